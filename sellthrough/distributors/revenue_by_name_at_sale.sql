WITH daily_updates AS (
    SELECT * FROM updates QUALIFY update_id = max(update_id) OVER (PARTITION BY distributor_id, effective_date)
),
starts AS (SELECT distributor_id, min(distributor) AS distributor FROM distributors GROUP BY 1)
SELECT CASE WHEN u.update_id IS NULL THEN r.distributor ELSE u.distributor END AS distributor, year_month,
    count(*) AS sale_rows, coalesce(sum(exact_amount), 0)::DOUBLE AS revenue
FROM sales s
ASOF LEFT JOIN daily_updates u ON u.distributor_id = s.distributor_id AND s.sale_date >= u.effective_date
LEFT JOIN starts r ON r.distributor_id = s.distributor_id
GROUP BY 1, 2
