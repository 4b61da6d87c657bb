WITH marked AS (
    SELECT *, sum(exact_quantity) OVER same_day > 0 OR sum(exact_amount) OVER same_day > 0 AS active,
        sale_date = min(sale_date) OVER (PARTITION BY distributor_id, customer_id) AS won,
        coalesce(sum(exact_amount) OVER (PARTITION BY distributor, sale_year, seller), 0) AS seller_total
    FROM named_sales
    WINDOW same_day AS (PARTITION BY distributor, sale_date)
)
SELECT distributor, sale_year, coalesce(sum(exact_amount), 0)::DOUBLE AS revenue,
    coalesce(-sum(exact_amount) FILTER (amount < 0), 0)::DOUBLE AS refunded,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (won) AS new_customers,
    count(DISTINCT sale_date) FILTER (active) AS active_days,
    first(seller ORDER BY seller_total DESC, seller) FILTER (seller <> '') AS top_seller,
    (max(seller_total) FILTER (seller <> ''))::DOUBLE AS top_seller_revenue
FROM marked
GROUP BY distributor, sale_year
