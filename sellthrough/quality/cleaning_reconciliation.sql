WITH classed AS (
    SELECT *,
        CASE
            WHEN sale_date IS NULL THEN 'date'
            WHEN distributor_id IS NULL OR customer_id IS NULL THEN 'id'
            WHEN row_number() OVER (
                PARTITION BY sale_date, distributor_id, customer_id, seller, quantity, amount
            ) > 1 THEN 'copy'
            ELSE 'kept'
        END AS fate
    FROM dated_rows
    WHERE origin = 'history'
)
SELECT distributor_id, count(*) AS raw_rows, count(*) FILTER (fate = 'date') AS bad_date_rows,
    count(*) FILTER (fate = 'id') AS missing_id_rows, count(*) FILTER (fate = 'copy') AS duplicate_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    count(*) FILTER (raw_date = strftime(sale_date, '%d/%m/%Y')) AS day_first_rows,
    coalesce(sum(exact_amount), 0)::DOUBLE AS raw_amount,
    coalesce(sum(exact_amount) FILTER (fate = 'kept'), 0)::DOUBLE AS kept_amount
FROM classed
GROUP BY distributor_id
