SELECT sale_date, distributor_id::INT AS distributor_id, customer_id::INT AS customer_id, seller, quantity, amount
FROM file_sales
