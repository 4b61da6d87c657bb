WITH RECURSIVE served AS (SELECT DISTINCT distributor_id, customer_id, seller FROM sales WHERE seller <> ''),
links AS (
    SELECT DISTINCT distributor_id, a.seller, b.seller AS colleague
    FROM served a JOIN served b USING (distributor_id, customer_id)
),
reach (distributor_id, seller, origin) AS (
    SELECT distributor_id, seller, seller FROM links GROUP BY ALL HAVING seller = min(colleague)
    UNION
    SELECT distributor_id, colleague, origin FROM reach JOIN links USING (distributor_id, seller)
),
placed AS (SELECT distributor_id, seller, min(origin) AS territory FROM reach GROUP BY ALL),
sizes AS (
    SELECT distributor_id, territory, count(DISTINCT seller) AS sellers, count(DISTINCT customer_id) AS customers
    FROM placed JOIN served USING (distributor_id, seller) GROUP BY ALL
)
SELECT * FROM placed JOIN sizes USING (distributor_id, territory)
