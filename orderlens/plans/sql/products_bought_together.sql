, held AS (SELECT DISTINCT invoice_no, stock_code FROM priced WHERE invoice_no IS NOT NULL),
counted AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS n_both, x.n AS n_a, y.n AS n_b,
       count(*) / x.n AS confidence_ab, count(*) / y.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM held) / (x.n * y.n) AS lift
FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN counted x ON x.stock_code = a.stock_code JOIN counted y ON y.stock_code = b.stock_code
GROUP BY a.stock_code, b.stock_code, x.n, y.n
