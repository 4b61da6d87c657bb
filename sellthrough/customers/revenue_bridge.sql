WITH spending AS (
    SELECT distributor_id, customer_id, month_start, coalesce(sum(exact_amount), 0) AS amount FROM sales GROUP BY ALL
),
calendar AS (
    SELECT distributor_id,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sales), INTERVAL 1 MONTH))::DATE AS m
    FROM spending GROUP BY distributor_id
),
states AS (
    SELECT distributor_id, m, min(month_start) AS first_month, sum(amount) FILTER (month_start = m) AS spent,
        sum(amount) FILTER (month_start = m - INTERVAL 1 MONTH) AS spent_before
    FROM calendar JOIN spending USING (distributor_id)
    GROUP BY distributor_id, m, customer_id
)
SELECT distributor_id, strftime(m, '%Y|%m') AS year_month,
    coalesce(sum(spent_before), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(spent) FILTER (first_month = m), 0)::DOUBLE AS won,
    coalesce(sum(spent) FILTER (first_month < m AND spent_before IS NULL), 0)::DOUBLE AS regained,
    coalesce(sum(spent - spent_before) FILTER (spent > spent_before), 0)::DOUBLE AS grown,
    coalesce(sum(spent - spent_before) FILTER (spent < spent_before), 0)::DOUBLE AS shrunk,
    coalesce(sum(-spent_before) FILTER (spent IS NULL), 0)::DOUBLE AS lost,
    coalesce(sum(spent), 0)::DOUBLE AS revenue
FROM states
GROUP BY distributor_id, m
