WITH ranked AS (
    SELECT version, year_month, distributor_id, seller, round(sum(exact_amount), 2) AS cents,
        row_number() OVER (
            PARTITION BY version, year_month ORDER BY cents DESC NULLS LAST, seller NULLS FIRST, distributor_id
        )::INT AS place
    FROM (SELECT 'old' AS version, * FROM sales UNION ALL SELECT 'new', * FROM (FROM sales UNION FROM feed_sales))
    WHERE year_month IN (SELECT year_month FROM sales)
    GROUP BY version, year_month, distributor_id, seller
)
SELECT n.year_month, n.distributor_id, n.seller, o.place AS old_rank, n.place AS new_rank,
    o.cents::DOUBLE AS old_revenue, n.cents::DOUBLE AS new_revenue
FROM ranked n
LEFT JOIN ranked o ON o.version = 'old' AND o.year_month = n.year_month AND o.distributor_id = n.distributor_id
    AND o.seller IS NOT DISTINCT FROM n.seller
WHERE n.version = 'new' AND (o.place <= 10 OR n.place <= 10)
    AND (o.place IS DISTINCT FROM n.place OR o.cents IS DISTINCT FROM n.cents)
