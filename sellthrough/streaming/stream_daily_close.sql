SELECT distributor_id, sale_date,
    count(*) FILTER (NOT late) AS on_time_rows,
    coalesce(sum(exact_amount) FILTER (NOT late), 0)::DOUBLE AS on_time_amount,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(exact_amount) FILTER (late), 0)::DOUBLE AS late_amount
FROM (
    SELECT distributor_id, sale_date, exact_amount, min(received_at)::DATE - sale_date > 7 AS late
    FROM messages GROUP BY sale_date, distributor_id, customer_id, seller, quantity, amount, exact_amount
)
GROUP BY distributor_id, sale_date
