SELECT distributor, year_month,
    row_number() OVER (PARTITION BY distributor, year_month ORDER BY cents DESC NULLS LAST, seller NULLS FIRST)::INT
        AS rank,
    seller, cents::DOUBLE AS revenue
FROM (SELECT distributor, year_month, seller, round(sum(exact_amount), 2) AS cents FROM named_sales GROUP BY ALL)
QUALIFY rank <= 10
