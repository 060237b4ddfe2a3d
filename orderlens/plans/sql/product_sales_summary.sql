SELECT stock_code, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(38,5)) AS revenue
FROM priced GROUP BY stock_code
