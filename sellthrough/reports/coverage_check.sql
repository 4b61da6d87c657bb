SELECT sale_year, month(month_start)::INT AS sale_month, row_number() OVER (ORDER BY month_start)::INT AS month_no,
    (SELECT min(sale_date) FROM sales) AS min_date, (SELECT max(sale_date) FROM sales) AS max_date
FROM (SELECT DISTINCT sale_year, month_start FROM sales)
