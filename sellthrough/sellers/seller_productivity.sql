WITH marked AS (
    SELECT *, sum(exact_quantity) OVER same_day > 0 OR sum(exact_amount) OVER same_day > 0 AS active,
        sale_date = min(sale_date) OVER (PARTITION BY distributor_id, customer_id) AS won
    FROM sales
    WINDOW same_day AS (PARTITION BY distributor_id, seller, sale_date)
)
SELECT distributor_id, seller, year_month, count(DISTINCT sale_date) FILTER (active) AS active_days,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (won) AS new_customers,
    coalesce(sum(exact_amount), 0)::DOUBLE AS revenue, revenue / nullif(active_days, 0) AS revenue_per_day
FROM marked
GROUP BY distributor_id, seller, year_month
