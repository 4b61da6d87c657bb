SELECT grain,
    CASE grain WHEN 'month' THEN month(sale_date) WHEN 'quarter' THEN quarter(sale_date) ELSE sale_year END::INT
        AS period,
    distributor, seller, round(sum(exact_amount), 2)::DOUBLE AS revenue
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM named_sales)
GROUP BY ALL
