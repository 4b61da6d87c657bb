SELECT DISTINCT distributor_id, customer_id, s.amount, s.sale_date, r.sale_date AS refund_date,
    r.year_month <> s.year_month AS crosses_month
FROM feed_sales s JOIN feed_sales r USING (distributor_id, customer_id)
WHERE isfinite(s.amount) AND s.amount > 0 AND r.amount = -s.amount AND r.sale_date - s.sale_date BETWEEN 0 AND 30
