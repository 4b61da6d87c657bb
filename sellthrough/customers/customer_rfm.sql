WITH profiles AS (
    SELECT customer_id, ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS recency_days,
        count(DISTINCT sale_date) AS frequency, round(coalesce(sum(exact_amount), 0), 2) AS cents
    FROM sales GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, cents::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
