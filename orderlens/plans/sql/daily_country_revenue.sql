SELECT CAST(invoice_ts AS DATE) AS date, country, CAST(sum(total_price) AS DECIMAL(38,5)) AS revenue,
       count(DISTINCT invoice_no) AS n_invoices
FROM sales GROUP BY 1, 2
