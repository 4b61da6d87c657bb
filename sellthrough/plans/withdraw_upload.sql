WITH carried AS (
    SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, exact_amount,
        bool_or(file_id <> (SELECT file_id FROM sales_csv_lines GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS stays
    FROM valid_rows
    WHERE origin = 'files'
    GROUP BY ALL
)
SELECT distributor_id::INT AS distributor_id, customer_id::INT AS customer_id,
    count(*) FILTER (NOT stays) AS removed_rows, count(*) FILTER (stays) AS sale_rows,
    coalesce(sum(exact_amount) FILTER (stays), 0)::DOUBLE AS revenue,
    min(sale_date) AS previous_date, min(sale_date) FILTER (stays) AS first_date
FROM carried
GROUP BY 1, 2
