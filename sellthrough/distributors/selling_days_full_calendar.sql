WITH calendar AS (
    SELECT distributor,
        unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM sales))::DATE
            AS calendar_day
    FROM (SELECT distributor FROM distributors UNION SELECT distributor FROM named_sales)
),
active AS (
    SELECT distributor, sale_date FROM named_sales
    GROUP BY ALL HAVING sum(exact_quantity) > 0 OR sum(exact_amount) > 0
)
SELECT c.distributor, strftime(calendar_day, '%Y|%m') AS year_month, count(*)::INT AS total_days,
    count(sale_date) AS active_days, count(*) - count(sale_date) AS idle_days,
    count(*) FILTER (sale_date IS NULL AND isodow(calendar_day) <= 5) AS idle_weekdays
FROM calendar c LEFT JOIN active a ON a.distributor IS NOT DISTINCT FROM c.distributor AND sale_date = calendar_day
GROUP BY 1, 2
