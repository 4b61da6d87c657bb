WITH steps AS (
    SELECT *, lead(valid_from) OVER timeline AS valid_to, row_number() OVER timeline AS step
    FROM (
        SELECT distributor_id, NULL::DATE AS valid_from, min(distributor) AS distributor FROM distributors GROUP BY 1
        UNION ALL
        SELECT distributor_id, effective_date, last(distributor ORDER BY update_id) FROM updates GROUP BY 1, 2
    )
    WINDOW timeline AS (PARTITION BY distributor_id ORDER BY valid_from NULLS FIRST)
)
SELECT distributor_id, first(valid_from ORDER BY step) AS valid_from, last(valid_to ORDER BY step) AS valid_to,
    distributor
FROM (SELECT *, step - row_number() OVER (PARTITION BY distributor_id, distributor ORDER BY step) AS island FROM steps)
WHERE distributor IS NOT NULL
GROUP BY distributor_id, distributor, island
