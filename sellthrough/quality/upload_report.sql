WITH classed AS (
    SELECT *,
        CASE
            WHEN sale_date IS NULL OR distributor_id IS NULL OR customer_id IS NULL THEN 'rejected'
            WHEN row_number() OVER (
                PARTITION BY sale_date, distributor_id, customer_id, seller, quantity, amount ORDER BY file_id
            ) > 1 THEN 'repeated'
            ELSE 'new'
        END AS fate
    FROM dated_rows
    WHERE origin = 'files'
)
SELECT file_id, count(*) AS data_lines, count(*) FILTER (fate = 'rejected') AS rejected_lines,
    count(*) FILTER (fate = 'repeated') AS repeated_lines, count(*) FILTER (fate = 'new') AS new_sales,
    coalesce(sum(exact_amount) FILTER (fate = 'new'), 0)::DOUBLE AS new_amount,
    min(sale_date) AS first_date, max(sale_date) AS last_date
FROM classed
GROUP BY file_id
