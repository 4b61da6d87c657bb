WITH totals AS (
    SELECT grain,
        CASE grain WHEN 'month' THEN month(sale_date) WHEN 'quarter' THEN quarter(sale_date) ELSE sale_year END::INT
            AS period,
        distributor, seller, round(sum(exact_amount), 2) AS cents
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM named_sales)
    GROUP BY ALL
)
SELECT grain, period,
    row_number() OVER (
        PARTITION BY grain, period ORDER BY cents DESC NULLS LAST, seller NULLS FIRST, distributor NULLS FIRST
    )::INT AS rank,
    distributor, seller, cents::DOUBLE AS revenue
FROM totals
QUALIFY rank <= 10
