SELECT distributor_id, customer_id, min(sale_date) AS first_date, strftime(first_date, '%Y|%m') AS first_month,
    first(message_id ORDER BY received_at, message_id) AS message_id
FROM messages ANTI JOIN sales USING (distributor_id, customer_id)
GROUP BY distributor_id, customer_id
