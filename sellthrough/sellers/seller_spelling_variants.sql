WITH spelled AS (
    SELECT distributor_id, seller, count(*) AS sale_rows, coalesce(sum(exact_amount), 0) AS earned,
        trim(regexp_replace(lower(strip_accents(seller)), '[ \t\x{00A0}]+', ' ', 'g'), ' ') AS folded
    FROM sales GROUP BY distributor_id, seller
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY distributor_id, folded ORDER BY sale_rows DESC, seller) AS place
    FROM spelled WHERE folded <> ''
)
SELECT distributor_id, folded, count(*) AS spellings, min(seller) FILTER (place = 1) AS main_spelling,
    sum(earned)::DOUBLE AS revenue, (sum(earned) FILTER (place > 1))::DOUBLE AS stray_revenue
FROM placed
GROUP BY distributor_id, folded
HAVING spellings > 1
