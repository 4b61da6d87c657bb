WITH days AS (
    SELECT distributor, year_month, sale_date, sum(exact_quantity) > 0 OR sum(exact_amount) > 0 AS active
    FROM named_sales GROUP BY ALL
)
SELECT distributor, year_month, day(last_day(min(sale_date)))::INT AS total_days,
    count(*) FILTER (active AND distributor IS NOT NULL) AS active_days, total_days - active_days AS idle_days
FROM days
GROUP BY distributor, year_month
