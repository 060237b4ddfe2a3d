SELECT stock_code, count(*) AS n_changes, stddev_samp(pct_change) AS stddev_pct, max(abs(pct_change)) AS max_abs_pct
FROM (SELECT stock_code,
             round(CASE WHEN prev_price <> 0
                   THEN CAST(100 * (unit_price - prev_price) AS DOUBLE) / CAST(prev_price AS DOUBLE) END, 4) AS pct_change
      FROM (SELECT stock_code, unit_price,
                   lag(unit_price) OVER (PARTITION BY stock_code ORDER BY price_date) AS prev_price
            FROM prices WHERE price_date IS NOT NULL AND unit_price IS NOT NULL))
WHERE pct_change IS NOT NULL
GROUP BY stock_code
