SELECT s.file_id, s.line_no, s.line_text,
    concat_ws(',',
        CASE WHEN len(s.field) <> 6 THEN 'field_count' END,
        CASE WHEN d.sale_date IS NULL THEN 'date' END,
        CASE WHEN s.distributor_id IS NULL THEN 'distributor_id' END,
        CASE WHEN s.customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN s.quantity IS NULL AND s.field[5] IS NOT NULL THEN 'quantity' END,
        CASE WHEN s.amount IS NULL AND s.field[6] IS NOT NULL THEN 'amount' END
    ) AS problems,
    d.sale_date IS NULL OR s.distributor_id IS NULL OR s.customer_id IS NULL AS rejected
FROM scanned_sales s JOIN dated_rows d USING (file_id, line_no)
WHERE problems <> ''
