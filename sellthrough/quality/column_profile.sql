WITH texts (column_name, v) AS (
    SELECT 'sale_date', sale_date FROM raw_sales UNION ALL SELECT 'seller', seller FROM raw_sales
),
numbers (column_name, id, v) AS (
    SELECT 'distributor_id', distributor_id, distributor_id::DOUBLE FROM raw_sales
    UNION ALL SELECT 'customer_id', customer_id, customer_id FROM raw_sales
    UNION ALL SELECT 'quantity', 0, quantity FROM raw_sales
    UNION ALL SELECT 'amount', 0, amount FROM raw_sales
)
SELECT c.column_name, count(t.column_name) AS row_count, row_count - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count, count(*) FILTER (trim(v, ' ') = '') AS blank_count,
    count(*) FILTER (trim(v, ' ') <> '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
    max(length(v))::INT AS max_length, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
    NULL::BIGINT AS negative_count
FROM unnest(['sale_date', 'seller']) c (column_name) LEFT JOIN texts t USING (column_name)
GROUP BY c.column_name
UNION ALL
SELECT c.column_name, count(n.column_name), count(n.column_name) - count(v),
    count(DISTINCT (id, v)) FILTER (v IS NOT NULL), NULL, NULL, NULL,
    min(v) FILTER (isfinite(v)), max(v) FILTER (isfinite(v)), count(*) FILTER (isfinite(v) AND v < 0)
FROM unnest(['distributor_id', 'customer_id', 'quantity', 'amount']) c (column_name)
LEFT JOIN numbers n USING (column_name)
GROUP BY c.column_name
