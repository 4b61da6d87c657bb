WITH days AS (
    SELECT distributor, year_month, sale_date, sum(exact_quantity) > 0 OR sum(exact_amount) > 0 AS active
    FROM named_sales GROUP BY ALL
),
report AS (
    SELECT regexp_replace(coalesce(distributor, ''), '(["\\])', '\\\1', 'g') AS escaped, year_month,
        day(last_day(min(sale_date))) AS total_days,
        count(*) FILTER (active AND distributor IS NOT NULL) AS active_days
    FROM days GROUP BY distributor, year_month
)
SELECT true AS is_header, '"Distribuidor";"Ano|Mês";"Dias Totais";"Dias com Venda";"Dias sem Venda"' AS line_text
UNION ALL
SELECT false, '"' || concat_ws('";"', escaped, year_month, total_days, active_days, total_days - active_days) || '"'
FROM report
