WITH all_sales AS (
    SELECT *, false AS added FROM sales
    UNION ALL SELECT *, true FROM (FROM feed_sales EXCEPT FROM sales)
),
days AS (
    SELECT distributor, year_month, sale_date, sum(exact_quantity) > 0 OR sum(exact_amount) > 0 AS active,
        bool_or(added) AS added
    FROM all_sales LEFT JOIN distributors USING (distributor_id)
    GROUP BY distributor, year_month, sale_date
)
SELECT distributor, year_month, day(last_day(min(sale_date)))::INT AS total_days,
    count(*) FILTER (active AND distributor IS NOT NULL) AS active_days, total_days - active_days AS idle_days,
    bool_or(added) AS revised
FROM days
GROUP BY distributor, year_month
