, landed_rows AS (
  SELECT invoice_no, stock_code,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
         customer_id, country AS location, CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts,
         epoch_us(landed_at) AS landed
  FROM order_feed
  UNION ALL
  SELECT invoice_no, stock_code, quantity, customer_id, location, CAST(invoice_ts AS TIMESTAMP), 0 FROM pending_queue
),
closings AS (
  SELECT DISTINCT CAST(invoice_ts AS DATE) AS day, epoch_us(CAST(CAST(invoice_ts AS DATE) AS TIMESTAMP) + INTERVAL 28 HOURS) AS closes
  FROM landed_rows WHERE invoice_ts IS NOT NULL
),
closed_lines AS (
  SELECT r.*, c.day, c.closes
  FROM closings c JOIN landed_rows r ON r.landed < c.closes
  QUALIFY row_number() OVER (PARTITION BY c.day, invoice_no, stock_code
                             ORDER BY invoice_ts NULLS LAST, quantity NULLS LAST, customer_id NULLS LAST, location NULLS LAST) = 1
),
closed AS (
  SELECT l.day, l.invoice_no, CAST(CAST(l.quantity AS DECIMAL(10,0)) * p.unit_price AS DECIMAL(21,5)) AS price
  FROM closed_lines l, LATERAL (
    SELECT count(*) AS n, min(TRY_CAST(trim(unit_price) AS DECIMAL(10,5))) AS unit_price FROM price_feed p
    WHERE p.stock_code = l.stock_code AND CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) = l.day AND epoch_us(landed_at) < l.closes
  ) p
  WHERE CAST(l.invoice_ts AS DATE) = l.day AND p.n > 0 AND EXISTS (
    SELECT 1 FROM country_feed f
    WHERE regexp_full_match(trim(f.country_id), '[+-]?[0-9]+') AND regexp_full_match(trim(split_part(l.location, '-', 1)), '[+-]?[0-9]+')
      AND TRY_CAST(trim(f.country_id) AS INTEGER) = TRY_CAST(trim(split_part(l.location, '-', 1)) AS INTEGER) AND epoch_us(f.landed_at) < l.closes
  )
),
both_sides AS (
  SELECT day, invoice_no, price AS closed, 0 AS final FROM closed
  UNION ALL SELECT CAST(invoice_ts AS DATE), invoice_no, 0, price FROM priced
)
SELECT day AS sale_date, invoice_no, coalesce(sum(closed), 0) AS closed_total, coalesce(sum(final), 0) AS final_total,
       coalesce(sum(final), 0) - coalesce(sum(closed), 0) AS correction
FROM both_sides GROUP BY day, invoice_no HAVING coalesce(sum(final), 0) <> coalesce(sum(closed), 0)
