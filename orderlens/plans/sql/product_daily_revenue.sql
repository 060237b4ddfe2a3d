SELECT stock_code, CAST(invoice_ts AS DATE) AS date, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(38,5)) AS revenue
FROM priced GROUP BY 1, 2
