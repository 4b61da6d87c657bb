SELECT distributor_id, distributor, update_id, effective_date
FROM updates
QUALIFY row_number() OVER (PARTITION BY distributor_id ORDER BY effective_date DESC, update_id DESC) = 1
    AND NOT removed
UNION ALL
SELECT distributor_id, distributor, NULL, NULL FROM distributors ANTI JOIN updates USING (distributor_id)
