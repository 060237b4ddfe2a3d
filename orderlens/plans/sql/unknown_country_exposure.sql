SELECT country_id, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM located l
WHERE l.country_id IS NULL OR l.country_id NOT IN (SELECT country_id FROM country_names)
GROUP BY country_id
