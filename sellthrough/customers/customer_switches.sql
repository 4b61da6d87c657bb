WITH main AS (
    SELECT customer_id, year_month, distributor_id AS to_id, coalesce(sum(exact_amount), 0) AS spent
    FROM sales
    GROUP BY customer_id, year_month, distributor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, year_month ORDER BY spent DESC, distributor_id) = 1
)
SELECT year_month, from_id, to_id, count(*) AS customers, sum(spent)::DOUBLE AS revenue
FROM (SELECT *, lag(to_id) OVER (PARTITION BY customer_id ORDER BY year_month) AS from_id FROM main)
WHERE from_id <> to_id
GROUP BY ALL
