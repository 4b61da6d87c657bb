WITH ones AS (
    SELECT DISTINCT distributor, customer_id, min(year_month) AS year_month
    FROM named_sales GROUP BY distributor, distributor_id, customer_id
)
SELECT year_month, row_number() OVER (ORDER BY year_month)::INT AS month_no, year_month >= '2024|01' AS added,
    count(*) AS ones, (SELECT count(DISTINCT (distributor, customer_id)) FROM ones) - count(*) AS zeros
FROM ones
GROUP BY year_month
