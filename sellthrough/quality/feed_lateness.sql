SELECT distributor_id, count(*) AS messages, count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 7) AS late,
    count(*) FILTER (date_trunc('month', received_at) > date_trunc('month', sale_date)) AS after_month_end,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT *, (received_at::DATE - sale_date)::INT AS delay FROM messages)
GROUP BY distributor_id
