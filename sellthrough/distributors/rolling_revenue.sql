WITH calendar AS (
    SELECT distributor_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM sales GROUP BY distributor_id
),
daily AS (SELECT distributor_id, sale_date, sum(exact_amount) AS earned FROM sales GROUP BY ALL),
aged AS (SELECT *, sale_date + age::INT AS as_of_date FROM (SELECT *, unnest(range(31)) AS age FROM daily))
SELECT distributor_id, as_of_date, coalesce(sum(earned) FILTER (age = 0), 0)::DOUBLE AS revenue,
    coalesce(sum(earned) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(earned) FILTER (age < 30), 0)::DOUBLE AS revenue_30d,
    coalesce(sum(earned) FILTER (age < day(as_of_date)), 0)::DOUBLE AS month_to_date
FROM calendar LEFT JOIN aged USING (distributor_id, as_of_date)
GROUP BY distributor_id, as_of_date
