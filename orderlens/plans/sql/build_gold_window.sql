, w_lines AS (
  SELECT * FROM (
    SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts,
           row_number() OVER (PARTITION BY invoice_no, stock_code
             ORDER BY invoice_ts ASC NULLS LAST, quantity ASC NULLS LAST,
                      customer_id ASC NULLS LAST, location ASC NULLS LAST) AS rn
    FROM (SELECT invoice_no, stock_code,
                 CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
                 customer_id, country AS location,
                 CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts
          FROM order_feed WHERE landed_at <= TIMESTAMPTZ '2026-03-15 12:05:00+00'))
  WHERE rn = 1 AND invoice_ts >= TIMESTAMP '2026-03-15 08:00:00' AND invoice_ts < TIMESTAMP '2026-03-15 12:00:00'
),
w_merged AS (
  SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code
             ORDER BY invoice_ts ASC NULLS LAST, quantity ASC NULLS LAST,
                      customer_id ASC NULLS LAST, location ASC NULLS LAST) AS rn2
    FROM (SELECT invoice_no, stock_code, quantity, customer_id, location, invoice_ts FROM w_lines
          UNION ALL
          SELECT invoice_no, stock_code, quantity, customer_id, location, CAST(invoice_ts AS TIMESTAMP)
          FROM pending_queue))
  WHERE rn2 = 1
),
w_names AS (
  SELECT country_id, min(country_name) AS country FROM (
    SELECT CASE WHEN regexp_full_match(trim(country_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(country_id) AS INTEGER) END AS country_id, country_name
    FROM country_feed WHERE landed_at <= TIMESTAMPTZ '2026-03-15 12:05:00+00')
  WHERE country_id IS NOT NULL GROUP BY country_id
),
w_prices AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code, price_date
             ORDER BY unit_price ASC NULLS LAST, product_name ASC NULLS LAST,
                      product_description ASC NULLS LAST) AS rn
    FROM (SELECT stock_code, product_name, product_description,
                 TRY_CAST(trim(unit_price) AS DECIMAL(10,5)) AS unit_price,
                 CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) AS price_date
          FROM price_feed WHERE landed_at <= TIMESTAMPTZ '2026-03-15 12:05:00+00'))
  WHERE rn = 1
),
w_priced AS (
  SELECT m.invoice_no, m.customer_id, n.country,
         CASE CASE WHEN len(string_split(m.location, '-')) >= 2 THEN string_split(m.location, '-')[2] END
              WHEN '1' THEN 'North' WHEN '2' THEN 'South' WHEN '3' THEN 'East' WHEN '4' THEN 'West'
              WHEN '5' THEN 'Center' WHEN '6' THEN 'Islands' ELSE 'Unknown' END AS region,
         m.invoice_ts,
         CAST(CAST(m.quantity AS DECIMAL(10,0)) * p.unit_price AS DECIMAL(21,5)) AS price
  FROM w_merged m
  JOIN w_names n ON n.country_id =
       CASE WHEN regexp_full_match(trim(split_part(m.location, '-', 1)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(split_part(m.location, '-', 1)) AS INTEGER) END
  JOIN w_prices p ON p.stock_code = m.stock_code AND p.price_date = CAST(m.invoice_ts AS DATE)
)
SELECT invoice_no, customer_id, country, region, invoice_ts, CAST(sum(price) AS DECIMAL(31,5)) AS total_price
FROM w_priced GROUP BY ALL
