WITH visits AS (SELECT DISTINCT distributor_id, customer_id, month_start FROM sales),
calendar AS (
    SELECT distributor_id,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sales), INTERVAL 1 MONTH))::DATE AS m
    FROM visits GROUP BY distributor_id
),
states AS (
    SELECT distributor_id, m, min(month_start) AS first_month, bool_or(month_start = m) AS here,
        bool_or(month_start = m - INTERVAL 1 MONTH) AS was_here
    FROM calendar JOIN visits USING (distributor_id)
    GROUP BY distributor_id, m, customer_id
)
SELECT distributor_id, strftime(m, '%Y|%m') AS year_month, count(*) FILTER (here) AS active,
    count(*) FILTER (first_month = m) AS new_customers, count(*) FILTER (here AND was_here) AS retained,
    count(*) FILTER (here AND NOT was_here AND first_month < m) AS returned,
    count(*) FILTER (was_here AND NOT here) AS lost, count(*) FILTER (first_month <= m) AS total_customers
FROM states
GROUP BY distributor_id, m
