SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, message_id
FROM valid_rows
WHERE origin IN ('history', 'feed')
QUALIFY row_number() OVER (
    PARTITION BY sale_date, distributor_id, customer_id, seller, quantity, amount
    ORDER BY received_at NULLS FIRST, message_id
) = 1
