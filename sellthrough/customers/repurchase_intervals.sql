WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY distributor_id, customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT distributor_id, customer_id, sale_date FROM sales)
)
SELECT *, days_since_last > 3 * median_gap AS overdue
FROM (
    SELECT distributor_id, customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
        max(gap)::INT AS max_gap, ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS days_since_last
    FROM gaps GROUP BY distributor_id, customer_id
)
WHERE purchase_days > 1
