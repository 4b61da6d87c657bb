WITH named AS (SELECT * FROM file_sales LEFT JOIN file_distributors USING (distributor_id)),
matrix AS (
    SELECT count(DISTINCT won) AS ones
    FROM (SELECT distributor, distributor_id, customer_id, min(year_month) AS won FROM named GROUP BY ALL)
    GROUP BY distributor, customer_id
),
report AS (
    SELECT count(*) FILTER (active AND distributor IS NOT NULL) AS active_days
    FROM (
        SELECT distributor, year_month, sale_date, sum(exact_quantity) > 0 OR sum(exact_amount) > 0 AS active
        FROM named GROUP BY ALL
    )
    GROUP BY distributor, year_month
),
rankings AS (
    SELECT grain, cents
    FROM (
        SELECT grain,
            CASE grain WHEN 'month' THEN month(sale_date) WHEN 'quarter' THEN quarter(sale_date) ELSE sale_year END
                AS period,
            distributor, seller, round(sum(exact_amount), 2) AS cents
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM named)
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY grain, period ORDER BY cents DESC NULLS LAST) <= 10
),
measured (output_name, row_count, figure) AS (
    SELECT 'sales', count(*), sum(exact_amount)::DOUBLE FROM file_sales
    UNION ALL SELECT 'distributors', count(*), sum(distributor_id) FROM file_distributors
    UNION ALL SELECT unnest(['new_customers', 'new_customers_parquet']), count(*), sum(ones) FROM matrix
    UNION ALL SELECT unnest(['selling_days', 'selling_days_csv']), count(*), sum(active_days) FROM report
    UNION ALL SELECT 'ranking_month', count(*), sum(cents) FROM rankings WHERE grain = 'month'
    UNION ALL SELECT 'ranking_quarter', count(*), sum(cents) FROM rankings WHERE grain = 'quarter'
    UNION ALL SELECT 'ranking_year', count(*), sum(cents) FROM rankings WHERE grain = 'year'
)
SELECT output_name, row_count, coalesce(figure, 0) AS control_total FROM measured
