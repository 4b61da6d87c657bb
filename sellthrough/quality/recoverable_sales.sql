WITH reread AS (
    SELECT
        CASE
            WHEN text LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(dated, '\d{4}-\d\d?-\d\d?') THEN try_strptime(dated, '%Y-%m-%d')
            WHEN regexp_full_match(dated, '\d\d?/\d\d?/\d{4}') THEN try_strptime(dated, '%d/%m/%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(text[:-3] || '20' || text[-2:], '%d/%m/%Y')
            WHEN regexp_full_match(text, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(text, '%d.%m.%Y')
        END::DATE AS sale_date,
        distributor_id, customer_id, seller, quantity, amount
    FROM (
        SELECT * EXCLUDE (sale_date), trim(raw_date, ' ') AS text,
            regexp_replace(text, ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', '') AS dated
        FROM dated_rows
        WHERE origin = 'history' AND distributor_id IS NOT NULL AND customer_id IS NOT NULL
    )
)
SELECT * FROM reread WHERE sale_date IS NOT NULL
EXCEPT
SELECT sale_date, distributor_id, customer_id, seller, quantity, amount FROM sales
