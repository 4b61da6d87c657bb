-- The cleaned inputs that the other SQL definitions build on. The columns exact_quantity and exact_amount
-- are the measures as decimals, null where they are not finite.
WITH
sales_line_fields AS (
    SELECT file_id, line_no, line_text,
        list_transform(
            regexp_extract_all(line_text || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
            lambda f: nullif(
                CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END, '')
        ) AS field
    FROM sales_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
scanned_sales AS (
    SELECT file_id, line_no, line_text, field, field[1] AS sale_date, id[1] AS distributor_id,
        id[2] AS customer_id, field[4] AS seller, measure[1] AS quantity, measure[2] AS amount
    FROM (
        SELECT *,
            list_transform([field[2], field[3]], lambda f:
                CASE WHEN regexp_full_match(f, '[+-]?\d+') THEN try_cast(f AS INT) END) AS id,
            list_transform([field[5], field[6]], lambda f:
                CASE WHEN NOT regexp_matches(f, '[_\t]') THEN try_cast(f AS DOUBLE) END) AS measure
        FROM sales_line_fields
    )
),
dated_rows AS NOT MATERIALIZED (
    SELECT origin, message_id, received_at, file_id, line_no, sale_date AS raw_date, seller AS raw_seller,
        CASE
            WHEN sale_date LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') THEN try_strptime(sale_date, '%Y-%m-%d')
            WHEN regexp_full_match(sale_date, '\d\d/\d\d/\d{4}') THEN try_strptime(sale_date, '%d/%m/%Y')
        END::DATE AS sale_date,
        distributor_id, customer_id, trim(seller, ' ') AS seller, quantity, amount,
        try_cast(quantity::VARCHAR AS DECIMAL(38, 6)) AS exact_quantity,
        try_cast(amount::VARCHAR AS DECIMAL(38, 6)) AS exact_amount
    FROM (
        SELECT 'history' AS origin, * FROM raw_sales
        UNION ALL BY NAME SELECT 'feed' AS origin, * FROM sales_feed
        UNION ALL BY NAME SELECT 'files' AS origin, * EXCLUDE (line_text, field) FROM scanned_sales
    )
),
valid_rows AS NOT MATERIALIZED (
    SELECT * FROM dated_rows
    WHERE sale_date IS NOT NULL AND distributor_id IS NOT NULL AND customer_id IS NOT NULL
),
clean_rows AS NOT MATERIALIZED (
    SELECT DISTINCT origin, sale_date, distributor_id, customer_id, seller, quantity, amount,
        exact_quantity, exact_amount, date_trunc('month', sale_date)::DATE AS month_start,
        strftime(sale_date, '%Y|%m') AS year_month, year(sale_date)::INT AS sale_year
    FROM valid_rows
),
sales AS (SELECT * EXCLUDE (origin) FROM clean_rows WHERE origin = 'history'),
feed_sales AS (SELECT * EXCLUDE (origin) FROM clean_rows WHERE origin = 'feed'),
file_sales AS (SELECT * EXCLUDE (origin) FROM clean_rows WHERE origin = 'files'),
messages AS (SELECT DISTINCT * FROM valid_rows WHERE origin = 'feed'),
distributors AS (
    SELECT DISTINCT distributor_id, trim(distributor, ' ') AS distributor
    FROM raw_distributors
    WHERE distributor_id IS NOT NULL AND distributor IS NOT NULL
),
file_distributors AS (
    SELECT DISTINCT try_cast(field[1] AS INT) AS distributor_id, trim(field[2], ' ') AS distributor
    FROM (
        SELECT list_transform(
            regexp_extract_all(line_text || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END
        ) AS field
        FROM distributor_csv_lines
        WHERE line_no > 1
    )
    WHERE regexp_full_match(field[1], '[+-]?\d+') AND distributor_id IS NOT NULL AND field[2] <> ''
),
named_sales AS (SELECT * FROM sales LEFT JOIN distributors USING (distributor_id)),
updates AS (
    SELECT update_id, effective_date, distributor_id, removed,
        CASE WHEN NOT removed THEN trim(distributor, ' ') END AS distributor
    FROM distributor_updates
    WHERE distributor_id IS NOT NULL AND (removed OR distributor_updates.distributor IS NOT NULL)
)
