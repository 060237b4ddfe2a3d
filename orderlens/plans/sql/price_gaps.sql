SELECT s.stock_code, CAST(d.day AS DATE) AS missing_date
FROM (SELECT stock_code, min(price_date) AS f, max(price_date) AS l FROM prices
      WHERE price_date IS NOT NULL GROUP BY stock_code) s,
     LATERAL generate_series(s.f + 1, s.l - 1, INTERVAL 1 DAY) AS d(day)
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.stock_code = s.stock_code AND p.price_date = CAST(d.day AS DATE))
