, self_framed AS (
  SELECT 0 AS kind, stock_code, quantity, NULL::TIMESTAMP AS invoice_ts, NULL::VARCHAR AS invoice_no,
         NULL::VARCHAR AS product_name, NULL::VARCHAR AS customer_id
  FROM (SELECT stock_code, quantity FROM sale_item_history WHERE stock_code IN (SELECT stock_code FROM batch)
        UNION ALL SELECT stock_code, quantity FROM batch)
  UNION ALL
  SELECT 1, stock_code, quantity, invoice_ts, invoice_no, product_name, customer_id FROM batch
),
self_scored AS (
  SELECT stock_code, invoice_no, product_name, quantity, invoice_ts, customer_id,
         CAST(median_quantity AS INTEGER) AS median_quantity, stddev_quantity,
         CASE WHEN stddev_quantity <> 0
              THEN (quantity - median_quantity) / stddev_quantity END AS quantity_deviation
  FROM (SELECT *, quantile_disc(quantity, 0.5) OVER w AS median_quantity,
               stddev_samp(quantity) OVER w AS stddev_quantity
        FROM self_framed
        WINDOW w AS (PARTITION BY stock_code
                     ORDER BY kind, invoice_ts ASC NULLS LAST, invoice_no ASC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
  WHERE kind = 1
)
SELECT * FROM self_scored WHERE abs(round(quantity_deviation, 9)) > 2
