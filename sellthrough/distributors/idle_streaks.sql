WITH idle AS (
    SELECT distributor_id,
        unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM sales), INTERVAL 1 DAY))::DATE AS idle_day
    FROM sales GROUP BY distributor_id
    EXCEPT
    SELECT distributor_id, sale_date FROM sales GROUP BY ALL HAVING sum(exact_quantity) > 0 OR sum(exact_amount) > 0
)
SELECT distributor_id, min(idle_day) AS start_date, max(idle_day) AS end_date, count(*)::INT AS idle_days,
    end_date = (SELECT max(sale_date) FROM sales) AS ongoing
FROM (SELECT *, idle_day - row_number() OVER (PARTITION BY distributor_id ORDER BY idle_day)::INT AS island FROM idle)
GROUP BY distributor_id, island
HAVING idle_days >= 3
