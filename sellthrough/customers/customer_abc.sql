WITH ranked AS (
    SELECT *, row_number() OVER by_revenue::INT AS rank, sum(cents) OVER by_revenue AS so_far,
        sum(cents) OVER (PARTITION BY distributor_id, sale_year) AS whole
    FROM (SELECT distributor_id, sale_year, customer_id, round(sum(exact_amount), 2) AS cents FROM sales GROUP BY ALL)
    WHERE cents > 0
    WINDOW by_revenue AS (PARTITION BY distributor_id, sale_year ORDER BY cents DESC, customer_id)
)
SELECT distributor_id, sale_year, customer_id, cents::DOUBLE AS revenue, rank, so_far / whole AS cumulative_share,
    CASE WHEN 5 * (so_far - cents) < 4 * whole THEN 'A' WHEN 20 * (so_far - cents) < 19 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
