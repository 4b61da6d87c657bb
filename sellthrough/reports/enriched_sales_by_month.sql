SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, distributor, sale_year,
    quarter(sale_date)::INT AS sale_quarter, month(sale_date)::INT AS sale_month,
    day(sale_date)::INT AS sale_day, year_month, month_start, day(last_day(sale_date))::INT AS total_days
FROM named_sales
