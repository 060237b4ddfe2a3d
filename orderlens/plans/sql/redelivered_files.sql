SELECT feed, source_file, count(DISTINCT landed_at) AS n_landings, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(*) AS n_rows
FROM (SELECT 'order' AS feed, source_file, landed_at FROM order_feed
      UNION ALL SELECT 'price', source_file, landed_at FROM price_feed
      UNION ALL SELECT 'country', source_file, landed_at FROM country_feed)
GROUP BY feed, source_file
HAVING count(DISTINCT landed_at) >= 2
