WITH codes AS (
    SELECT distributor_id,
        (SELECT count(*) FROM distributors d WHERE d.distributor_id = c.distributor_id) AS name_count,
        EXISTS (
            FROM distributors d JOIN distributors o USING (distributor)
            WHERE d.distributor_id = c.distributor_id AND o.distributor_id <> d.distributor_id
        ) AS shares_name,
        (SELECT count(*) FROM sales s WHERE s.distributor_id = c.distributor_id) AS sale_rows,
        (SELECT coalesce(sum(exact_amount), 0) FROM sales s WHERE s.distributor_id = c.distributor_id) AS earned
    FROM (SELECT distributor_id FROM sales UNION SELECT distributor_id FROM distributors) c
)
SELECT * EXCLUDE (earned), earned::DOUBLE AS revenue,
    CASE WHEN name_count = 0 THEN 0 ELSE earned * (name_count - 1) END::DOUBLE AS overcounted,
    CASE
        WHEN name_count = 0 THEN 'unknown' WHEN name_count > 1 THEN 'ambiguous' WHEN shares_name THEN 'shared'
        WHEN sale_rows = 0 THEN 'idle' ELSE 'ok'
    END AS status
FROM codes
