SELECT CAST(invoice_ts AS DATE) AS date, count(DISTINCT customer_id) AS n_customers_approx
FROM sales WHERE invoice_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
