SELECT *, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS side
FROM (
    SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, amount / quantity AS unit_price,
        median(amount / quantity) OVER (PARTITION BY distributor_id, sale_year) AS median_price
    FROM sales
    WHERE isfinite(quantity) AND quantity > 0 AND isfinite(amount) AND amount > 0
)
WHERE unit_price > 5 * median_price OR median_price > 5 * unit_price
