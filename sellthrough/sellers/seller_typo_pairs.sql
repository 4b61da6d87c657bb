-- DuckDB's levenshtein counts bytes, so each position of the edit is tried on the code points instead.
WITH spelled AS (SELECT distributor_id, seller, count(*) AS sale_rows FROM sales WHERE seller <> '' GROUP BY ALL),
tried AS (
    SELECT a.distributor_id, a.seller AS seller_a, b.seller AS seller_b, a.sale_rows AS rows_a, b.sale_rows AS rows_b,
        unnest(range(1, length(a.seller) + 2)) AS i
    FROM spelled a JOIN spelled b ON a.distributor_id = b.distributor_id AND a.seller < b.seller
    WHERE abs(length(a.seller) - length(b.seller)) <= 1
)
SELECT DISTINCT * EXCLUDE (i)
FROM tried
WHERE left(seller_a, i - 1) = left(seller_b, i - 1)
    AND (substr(seller_a, i + 1) IN (substr(seller_b, i), substr(seller_b, i + 1))
        OR substr(seller_a, i) = substr(seller_b, i + 1))
