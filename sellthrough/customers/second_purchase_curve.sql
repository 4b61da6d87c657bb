WITH waits AS (
    SELECT distributor_id, len(dates) > 1 AS repeated,
        (coalesce(dates[2], (SELECT max(sale_date) FROM sales)) - dates[1])::INT AS waited
    FROM (
        SELECT distributor_id, list_sort(list(DISTINCT sale_date)) AS dates
        FROM sales GROUP BY distributor_id, customer_id
    )
),
steps AS (
    SELECT distributor_id, wait_days, count(*) FILTER (waited >= wait_days) AS at_risk,
        count(*) FILTER (repeated AND waited = wait_days) AS repeats
    FROM (SELECT DISTINCT distributor_id, waited AS wait_days FROM waits WHERE repeated)
    JOIN waits USING (distributor_id)
    GROUP BY distributor_id, wait_days
)
SELECT *, product(1 - repeats / at_risk) OVER (PARTITION BY distributor_id ORDER BY wait_days) AS still_waiting
FROM steps
