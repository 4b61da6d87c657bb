WITH RECURSIVE borne AS (
    SELECT * FROM (FROM distributors UNION SELECT distributor_id, distributor FROM updates) WHERE distributor <> ''
),
reach (distributor_id, peer) AS (
    SELECT distributor_id, distributor_id FROM (SELECT distributor_id FROM borne UNION SELECT distributor_id FROM sales)
    UNION
    SELECT r.distributor_id, b.distributor_id
    FROM reach r JOIN borne a ON a.distributor_id = r.peer JOIN borne b ON b.distributor = a.distributor
),
earnings AS (SELECT distributor_id AS peer, sum(exact_amount) AS earned FROM sales GROUP BY 1)
SELECT distributor_id, min(peer) AS group_id, count(*) AS group_size, coalesce(sum(earned), 0)::DOUBLE AS group_revenue
FROM reach LEFT JOIN earnings USING (peer)
GROUP BY distributor_id
