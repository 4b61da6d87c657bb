SELECT sale_date, distributor_id, customer_id, seller, quantity, amount,
    count(*) AS copies, count(DISTINCT (raw_date, raw_seller)) AS raw_forms
FROM valid_rows
WHERE origin = 'history'
GROUP BY ALL
HAVING copies > 1
