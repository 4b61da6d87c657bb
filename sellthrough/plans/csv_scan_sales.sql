SELECT sale_date, distributor_id, customer_id, seller, quantity, amount FROM scanned_sales
WHERE regexp_matches(line_text, '[^\x00-\x20]')
