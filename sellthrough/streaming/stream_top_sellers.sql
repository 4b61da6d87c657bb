SELECT year_month,
    row_number() OVER (
        PARTITION BY year_month ORDER BY cents DESC NULLS LAST, seller NULLS FIRST, distributor NULLS FIRST
    )::INT AS rank,
    distributor, seller, cents::DOUBLE AS revenue
FROM (
    SELECT year_month, distributor, seller, round(sum(exact_amount), 2) AS cents
    FROM feed_sales LEFT JOIN distributors USING (distributor_id) GROUP BY ALL
)
QUALIFY rank <= 10
