WITH refunded AS (
    SELECT distributor_id, customer_id, sale_date AS refund_date, amount, count(*) AS refunds
    FROM sales WHERE isfinite(amount) AND amount < 0 GROUP BY ALL
)
SELECT r.distributor_id, r.customer_id, r.refund_date, r.amount, r.refunds, count(s.sale_date) AS candidates,
    max(s.sale_date) AS sale_date, (r.refund_date - max(s.sale_date))::INT AS days_after
FROM refunded r
LEFT JOIN sales s ON s.distributor_id = r.distributor_id AND s.customer_id = r.customer_id
    AND s.amount = -r.amount AND s.sale_date <= r.refund_date
GROUP BY r.distributor_id, r.customer_id, r.refund_date, r.amount, r.refunds
