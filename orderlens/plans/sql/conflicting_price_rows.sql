SELECT stock_code, price_date,
       count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) AS n_prices,
       min(unit_price) AS kept_price
FROM (SELECT stock_code, TRY_CAST(trim(unit_price) AS DECIMAL(10,5)) AS unit_price,
             CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) AS price_date FROM price_feed)
GROUP BY stock_code, price_date
HAVING count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) >= 2
