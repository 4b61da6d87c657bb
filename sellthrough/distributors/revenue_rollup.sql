SELECT grain,
    CASE grain
        WHEN 'month' THEN year_month
        WHEN 'quarter' THEN year_month[:5] || 'Q' || quarter(sale_date)
        WHEN 'year' THEN year_month[:4]
        ELSE 'all'
    END AS period,
    org_level, CASE WHEN org_level <> 'network' THEN distributor_id END AS distributor_id,
    CASE WHEN org_level = 'seller' THEN seller END AS seller,
    count(*) AS sale_rows, count(DISTINCT customer_id) AS customers, round(sum(exact_amount), 2)::DOUBLE AS revenue
FROM (
    SELECT *, unnest(['seller', 'distributor', 'network']) AS org_level
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM sales)
)
GROUP BY 1, 2, 3, 4, 5
