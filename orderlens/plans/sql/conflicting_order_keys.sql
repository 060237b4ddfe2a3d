SELECT t.invoice_no, t.stock_code, count(*) AS n_rows,
       count(DISTINCT (t.quantity, t.customer_id, t.location, t.invoice_ts)) AS n_variants,
       any_value(l.quantity) AS kept_quantity
FROM typed_lines t
JOIN logs l ON t.invoice_no IS NOT DISTINCT FROM l.invoice_no AND t.stock_code IS NOT DISTINCT FROM l.stock_code
GROUP BY t.invoice_no, t.stock_code
HAVING count(DISTINCT (t.quantity, t.customer_id, t.location, t.invoice_ts)) >= 2
