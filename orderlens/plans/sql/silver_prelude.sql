-- Silver and gold building blocks in DuckDB, over views named like the feed tables.
WITH
typed_lines AS (
  SELECT invoice_no, stock_code,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
         customer_id,
         country AS location,
         CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts
  FROM order_feed
),
logs AS (
  SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY invoice_no, stock_code
          ORDER BY invoice_ts ASC NULLS LAST, quantity ASC NULLS LAST,
                   customer_id ASC NULLS LAST, location ASC NULLS LAST) AS rn
        FROM typed_lines)
  WHERE rn = 1
),
merged AS (
  SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY invoice_no, stock_code
          ORDER BY invoice_ts ASC NULLS LAST, quantity ASC NULLS LAST,
                   customer_id ASC NULLS LAST, location ASC NULLS LAST) AS rn
        FROM (SELECT * FROM typed_lines
              UNION ALL
              SELECT invoice_no, stock_code, quantity, customer_id, location,
                     CAST(invoice_ts AS TIMESTAMP) FROM pending_queue))
  WHERE rn = 1
),
countries AS (
  SELECT DISTINCT country_id, country_name
  FROM (SELECT CASE WHEN regexp_full_match(trim(country_id), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(country_id) AS INTEGER) END AS country_id,
               country_name
        FROM country_feed)
  WHERE country_id IS NOT NULL
),
country_names AS (
  SELECT country_id, min(country_name) AS country FROM countries GROUP BY country_id
),
prices AS (
  SELECT stock_code, product_name, product_description, unit_price, price_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY stock_code, price_date
          ORDER BY unit_price ASC NULLS LAST, product_name ASC NULLS LAST,
                   product_description ASC NULLS LAST) AS rn
        FROM (SELECT stock_code, product_name, product_description,
                     TRY_CAST(trim(unit_price) AS DECIMAL(10,5)) AS unit_price,
                     CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) AS price_date
              FROM price_feed))
  WHERE rn = 1
),
located AS (
  SELECT m.*,
         CASE WHEN regexp_full_match(trim(split_part(location, '-', 1)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(split_part(location, '-', 1)) AS INTEGER) END AS country_id,
         CASE WHEN len(string_split(location, '-')) >= 2
              THEN string_split(location, '-')[2] END AS region_id
  FROM merged m
),
enriched AS (
  SELECT l.invoice_no, l.stock_code, l.quantity, l.customer_id, l.location, l.invoice_ts,
         l.country_id, n.country,
         CASE l.region_id WHEN '1' THEN 'North' WHEN '2' THEN 'South' WHEN '3' THEN 'East'
                          WHEN '4' THEN 'West' WHEN '5' THEN 'Center' WHEN '6' THEN 'Islands'
                          ELSE 'Unknown' END AS region
  FROM located l JOIN country_names n ON l.country_id = n.country_id
),
priced AS (
  SELECT e.*, p.product_name, p.unit_price,
         CAST(CAST(e.quantity AS DECIMAL(10,0)) * p.unit_price AS DECIMAL(21,5)) AS price
  FROM enriched e JOIN prices p
    ON e.stock_code = p.stock_code AND CAST(e.invoice_ts AS DATE) = p.price_date
),
sales AS (
  SELECT invoice_no, customer_id, country, region, invoice_ts,
         CAST(sum(price) AS DECIMAL(31,5)) AS total_price
  FROM priced
  GROUP BY ALL
),
batch AS (
  SELECT invoice_no, stock_code, product_name, quantity, invoice_ts, customer_id FROM priced
),
framed AS (
  SELECT 0 AS kind, stock_code, quantity, NULL::TIMESTAMP AS invoice_ts, NULL::VARCHAR AS invoice_no,
         NULL::VARCHAR AS product_name, NULL::VARCHAR AS customer_id
  FROM sale_item_history WHERE stock_code IN (SELECT stock_code FROM batch)
  UNION ALL
  SELECT 1, stock_code, quantity, invoice_ts, invoice_no, product_name, customer_id FROM batch
),
scored AS (
  SELECT stock_code, invoice_no, product_name, quantity, invoice_ts, customer_id,
         CAST(median_quantity AS INTEGER) AS median_quantity, stddev_quantity,
         CASE WHEN stddev_quantity <> 0
              THEN (quantity - median_quantity) / stddev_quantity END AS quantity_deviation,
         n_frame
  FROM (SELECT *, quantile_disc(quantity, 0.5) OVER w AS median_quantity,
               stddev_samp(quantity) OVER w AS stddev_quantity,
               count(quantity) OVER w AS n_frame
        FROM framed
        WINDOW w AS (PARTITION BY stock_code
                     ORDER BY kind, invoice_ts ASC NULLS LAST, invoice_no ASC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
  WHERE kind = 1
),
anomalies AS (
  SELECT stock_code, invoice_no, product_name, quantity, invoice_ts, customer_id,
         median_quantity, stddev_quantity, quantity_deviation
  FROM scored WHERE abs(round(quantity_deviation, 9)) > 2
)
