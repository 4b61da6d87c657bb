SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, count(*) OVER same_key AS row_count
FROM sales
WINDOW same_key AS (PARTITION BY sale_date, distributor_id, customer_id)
QUALIFY row_number() OVER (same_key ORDER BY seller NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST) = 1
