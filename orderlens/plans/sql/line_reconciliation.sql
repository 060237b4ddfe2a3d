, classified AS (
  SELECT m.invoice_no, m.stock_code, CAST(m.invoice_ts AS DATE) AS invoice_date,
         CASE WHEN e.invoice_no IS NULL AND e.stock_code IS NULL AND e.country_id IS NULL THEN 'pending'
              WHEN p.stock_code IS NOT NULL THEN 'priced' ELSE 'unpriced' END AS status,
         p.price
  FROM located m
  LEFT JOIN enriched e ON m.invoice_no IS NOT DISTINCT FROM e.invoice_no
                      AND m.stock_code IS NOT DISTINCT FROM e.stock_code
  LEFT JOIN priced p ON m.invoice_no IS NOT DISTINCT FROM p.invoice_no
                    AND m.stock_code IS NOT DISTINCT FROM p.stock_code
)
SELECT c.invoice_date, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'priced') AS n_priced,
       count(*) FILTER (WHERE status = 'unpriced') AS n_unpriced,
       count(*) FILTER (WHERE status = 'pending') AS n_parked,
       CAST(sum(price) AS DECIMAL(31,5)) AS items_amount,
       (SELECT CAST(sum(total_price) AS DECIMAL(31,5)) FROM sales s
        WHERE CAST(s.invoice_ts AS DATE) IS NOT DISTINCT FROM c.invoice_date) AS sales_amount
FROM classified c GROUP BY c.invoice_date
