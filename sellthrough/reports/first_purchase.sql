SELECT distributor_id, customer_id, first_date, year_month AS first_month,
    min(seller) FILTER (sale_date = first_date AND seller <> '') AS seller,
    count(*) AS first_month_rows, coalesce(sum(exact_amount), 0)::DOUBLE AS first_month_amount
FROM (SELECT *, min(sale_date) OVER (PARTITION BY distributor_id, customer_id) AS first_date FROM sales)
WHERE month_start <= first_date
GROUP BY ALL
