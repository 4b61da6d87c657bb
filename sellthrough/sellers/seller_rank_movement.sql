WITH ranked AS (
    SELECT year_month, 12 * sale_year + month(month_start) AS month_index, distributor_id, seller,
        round(sum(exact_amount), 2) AS cents,
        row_number() OVER (
            PARTITION BY year_month ORDER BY cents DESC NULLS LAST, seller NULLS FIRST, distributor_id
        )::INT AS rank
    FROM sales GROUP BY 1, 2, 3, 4
),
streaks AS (
    SELECT month_index, rank,
        row_number() OVER (PARTITION BY distributor_id, seller, island ORDER BY month_index)::INT AS streak
    FROM (
        SELECT *, month_index - row_number() OVER (PARTITION BY distributor_id, seller ORDER BY month_index) AS island
        FROM ranked WHERE rank <= 10
    )
)
SELECT r.year_month, r.distributor_id, r.seller, r.cents::DOUBLE AS revenue, r.rank, p.rank AS previous_rank,
    p.rank - r.rank AS places_gained, coalesce(s.streak, 0) AS top_ten_streak
FROM ranked r
LEFT JOIN ranked p ON p.distributor_id = r.distributor_id AND p.seller IS NOT DISTINCT FROM r.seller
    AND p.month_index = r.month_index - 1
LEFT JOIN streaks s ON s.month_index = r.month_index AND s.rank = r.rank
