WITH openings AS (
    SELECT DISTINCT distributor_id, customer_id, sale_date AS start_date
    FROM feed_sales s
    WHERE NOT EXISTS (
        FROM feed_sales e
        WHERE e.distributor_id = s.distributor_id AND e.customer_id = s.customer_id
            AND s.sale_date - e.sale_date BETWEEN 1 AND 30
    )
)
SELECT s.distributor_id, s.customer_id, start_date, max(sale_date) AS end_date, count(*) AS sale_rows,
    coalesce(sum(exact_amount), 0)::DOUBLE AS revenue
FROM feed_sales s
ASOF JOIN openings o ON o.distributor_id = s.distributor_id AND o.customer_id = s.customer_id
    AND s.sale_date >= o.start_date
GROUP BY 1, 2, 3
