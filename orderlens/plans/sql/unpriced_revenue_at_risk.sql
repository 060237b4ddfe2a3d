, unpriced AS (
  SELECT e.* FROM enriched e
  WHERE e.invoice_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM prices p WHERE p.stock_code = e.stock_code AND p.price_date = CAST(e.invoice_ts AS DATE))
),
earlier AS (
  SELECT u.invoice_no, u.stock_code, u.invoice_ts, u.quantity, p.price_date, p.unit_price,
         row_number() OVER (PARTITION BY u.invoice_no, u.stock_code ORDER BY p.price_date DESC) AS rn
  FROM unpriced u LEFT JOIN prices p
    ON p.stock_code = u.stock_code AND p.price_date < CAST(u.invoice_ts AS DATE)
   AND p.unit_price IS NOT NULL
)
SELECT invoice_no, stock_code, invoice_ts, quantity, price_date AS last_price_date, unit_price AS last_unit_price,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(21,5)) AS amount
FROM earlier WHERE rn = 1
