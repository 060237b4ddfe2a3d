SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code
           ORDER BY invoice_ts ASC NULLS LAST, quantity ASC NULLS LAST,
                    customer_id ASC NULLS LAST, location ASC NULLS LAST) AS rn
  FROM typed_lines
  WHERE invoice_ts >= TIMESTAMP '2026-03-15 08:00:00' AND invoice_ts < TIMESTAMP '2026-03-15 12:00:00')
WHERE rn = 1
