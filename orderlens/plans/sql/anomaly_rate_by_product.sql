SELECT stock_code, count(*) AS n_lines,
       count(*) FILTER (WHERE abs(round(quantity_deviation, 9)) > 2) AS n_anomalies,
       round(100.0 * count(*) FILTER (WHERE abs(round(quantity_deviation, 9)) > 2) / count(*), 4) AS pct
FROM scored GROUP BY stock_code
