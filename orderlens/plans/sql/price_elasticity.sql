, daily AS (
  SELECT stock_code, CAST(invoice_ts AS DATE) AS day, sum(quantity) AS units, min(unit_price) AS price
  FROM priced GROUP BY ALL HAVING sum(quantity) > 0 AND min(unit_price) > 0
)
SELECT stock_code, count(*) AS n_days,
       CASE WHEN min(price) < max(price) THEN round(regr_slope(ln(CAST(units AS DOUBLE)), ln(CAST(price AS DOUBLE))), 6) END AS elasticity
FROM daily GROUP BY stock_code
