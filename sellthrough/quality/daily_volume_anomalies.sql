WITH calendar AS (
    SELECT distributor_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales GROUP BY distributor_id
),
counts AS (
    SELECT distributor_id, sale_date, count(customer_id) AS row_count
    FROM calendar LEFT JOIN sales USING (distributor_id, sale_date) GROUP BY ALL
),
expected AS (
    SELECT distributor_id, sale_date + 7 * weeks::INT AS sale_date, avg(row_count) AS expected_rows
    FROM (SELECT *, unnest(range(1, 9)) AS weeks FROM counts)
    GROUP BY 1, 2
    HAVING count(*) = 8
)
SELECT *, CASE WHEN row_count < expected_rows THEN 'low' ELSE 'high' END AS side
FROM counts JOIN expected USING (distributor_id, sale_date)
WHERE (row_count > 3 * expected_rows OR expected_rows > 3 * row_count) AND abs(row_count - expected_rows) >= 5
