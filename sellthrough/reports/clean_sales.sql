SELECT sale_date, distributor_id, customer_id, seller, quantity, amount FROM sales
