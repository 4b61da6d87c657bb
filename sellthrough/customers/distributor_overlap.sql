WITH accounts AS (
    SELECT *, count(*) OVER (PARTITION BY distributor_id) AS customers
    FROM (SELECT DISTINCT distributor_id, customer_id FROM sales)
)
SELECT a.distributor_id AS distributor_a, b.distributor_id AS distributor_b, a.customers AS customers_a,
    b.customers AS customers_b, count(*) AS shared_customers,
    count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM accounts a JOIN accounts b ON a.customer_id = b.customer_id AND a.distributor_id < b.distributor_id
GROUP BY 1, 2, 3, 4
