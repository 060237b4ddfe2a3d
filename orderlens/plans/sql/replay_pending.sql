, q AS (
  SELECT invoice_no, stock_code, quantity, customer_id, location, CAST(invoice_ts AS TIMESTAMP) AS invoice_ts,
         CASE WHEN regexp_full_match(trim(split_part(location, '-', 1)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(split_part(location, '-', 1)) AS INTEGER) END AS country_id
  FROM pending_queue
)
SELECT q.invoice_no, q.stock_code, q.quantity, q.customer_id, q.location, q.invoice_ts,
       CASE WHEN n.country_id IS NULL THEN 'pending' WHEN p.stock_code IS NULL THEN 'unpriced' ELSE 'priced' END AS status,
       CASE WHEN n.country_id IS NOT NULL AND p.stock_code IS NOT NULL
            THEN CAST(CAST(q.quantity AS DECIMAL(10,0)) * p.unit_price AS DECIMAL(21,5)) END AS price
FROM q LEFT JOIN country_names n ON n.country_id = q.country_id
LEFT JOIN prices p ON p.stock_code = q.stock_code AND p.price_date = CAST(q.invoice_ts AS DATE)
