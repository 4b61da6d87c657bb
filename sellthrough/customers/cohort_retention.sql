WITH members AS (SELECT distributor_id, customer_id, min(month_start) AS cohort FROM sales GROUP BY ALL),
sizes AS (SELECT distributor_id, cohort, count(*) AS cohort_size FROM members GROUP BY ALL),
ages AS (
    SELECT distributor_id, cohort, date_diff('month', cohort, month_start)::INT AS age_months,
        count(DISTINCT customer_id) AS active, coalesce(sum(exact_amount), 0) AS earned
    FROM sales JOIN members USING (distributor_id, customer_id) GROUP BY ALL
)
SELECT distributor_id, strftime(cohort, '%Y|%m') AS cohort_month, age_months, cohort_size, active,
    active / cohort_size AS retention, earned::DOUBLE AS revenue,
    sum(earned) OVER (PARTITION BY distributor_id, cohort ORDER BY age_months)::DOUBLE / cohort_size
        AS value_per_customer
FROM ages JOIN sizes USING (distributor_id, cohort)
