WITH firsts AS (SELECT distributor_id, customer_id, min(year_month) AS won FROM sales GROUP BY ALL),
matrix AS (
    SELECT distributor, customer_id, list_sort(list(DISTINCT won)) AS months,
        (SELECT list_sort(list(DISTINCT won)) FROM firsts) AS all_months
    FROM firsts LEFT JOIN distributors USING (distributor_id)
    GROUP BY distributor, customer_id
)
SELECT distributor, customer_id,
    array_to_string(list_transform(all_months, lambda m: list_contains(months, m)::INT), '') AS flags,
    array_to_string(months, ',') AS new_months
FROM matrix
