SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts
FROM located l
WHERE l.country_id IS NULL OR l.country_id NOT IN (SELECT country_id FROM country_names)
