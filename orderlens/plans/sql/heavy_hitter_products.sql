SELECT stock_code, count(*) AS n_lines_est FROM order_feed WHERE stock_code IS NOT NULL
GROUP BY stock_code ORDER BY n_lines_est DESC, stock_code LIMIT 20
