SELECT distributor_id, customer_id, min(sale_date) AS first_date,
    min(sale_date) FILTER (origin = 'history') AS previous_date,
    CASE WHEN previous_date IS NULL THEN 'new' WHEN first_date < previous_date THEN 'earlier' ELSE 'same' END
        AS outcome
FROM valid_rows
WHERE origin IN ('history', 'feed')
GROUP BY distributor_id, customer_id
