WITH trials (save_mode, existed, refused, holds_old, holds_new) AS (
    VALUES ('append', true, false, true, true), ('append', false, false, false, true),
        ('overwrite', true, false, false, true), ('overwrite', false, false, false, true),
        ('ignore', true, false, true, false), ('ignore', false, false, false, true),
        ('error', true, true, true, false), ('error', false, false, false, true)
)
SELECT save_mode, existed, refused, count(sale_date) AS row_count, coalesce(sum(exact_amount), 0)::DOUBLE AS amount
FROM trials LEFT JOIN sales ON CASE WHEN sale_date < DATE '2024-01-01' THEN holds_old ELSE holds_new END
GROUP BY save_mode, existed, refused
