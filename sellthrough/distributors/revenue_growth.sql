WITH calendar AS (
    SELECT distributor_id,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sales), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM sales GROUP BY distributor_id
),
monthly AS (
    SELECT distributor_id, month_start, coalesce(sum(exact_amount), 0) AS earned
    FROM calendar LEFT JOIN sales USING (distributor_id, month_start) GROUP BY ALL
)
SELECT m.distributor_id, strftime(m.month_start, '%Y|%m') AS year_month, m.earned::DOUBLE AS revenue,
    CASE WHEN p.earned > 0 THEN m.earned / p.earned END AS month_ratio,
    CASE WHEN y.earned > 0 THEN m.earned / y.earned END AS year_ratio,
    sum(m.earned) OVER (PARTITION BY m.distributor_id, year(m.month_start) ORDER BY m.month_start)::DOUBLE
        AS year_to_date
FROM monthly m
LEFT JOIN monthly p ON p.distributor_id = m.distributor_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.distributor_id = m.distributor_id AND y.month_start = m.month_start - INTERVAL 1 YEAR
