WITH calendar AS (
    SELECT distributor_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM sales GROUP BY distributor_id
),
seen AS (
    SELECT distributor_id, customer_id, sale_date + age::INT AS as_of_date, age
    FROM (SELECT *, unnest(range(90)) AS age FROM (SELECT DISTINCT distributor_id, customer_id, sale_date FROM sales))
)
SELECT distributor_id, as_of_date, count(DISTINCT customer_id) FILTER (age < 1) AS customers_1d,
    count(DISTINCT customer_id) FILTER (age < 30) AS customers_30d, count(DISTINCT customer_id) AS customers_90d
FROM calendar LEFT JOIN seen USING (distributor_id, as_of_date)
GROUP BY distributor_id, as_of_date
