SELECT * FROM (
  SELECT p.*,
         CASE WHEN p.stock_code IS NULL THEN 'missing_product'
              WHEN try_strptime(p.price_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN TRY_CAST(trim(p.unit_price) AS DECIMAL(10,5)) IS NULL
                   OR TRY_CAST(trim(p.unit_price) AS DECIMAL(10,5)) < 0 THEN 'bad_price' END AS reason
  FROM price_feed p)
WHERE reason IS NOT NULL
