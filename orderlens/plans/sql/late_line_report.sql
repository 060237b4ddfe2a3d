SELECT CAST(invoice_ts AS DATE) AS invoice_date, count(*) AS n_lines,
       count(*) FILTER (WHERE landed_at > window_end) AS n_late,
       round(100.0 * count(*) FILTER (WHERE landed_at > window_end) / count(*), 4) AS pct
FROM (SELECT landed_at, invoice_ts,
             to_timestamp((floor(epoch(invoice_ts) / 14400) + 1) * 14400) AS window_end
      FROM (SELECT landed_at, CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts
            FROM order_feed)
      WHERE invoice_ts IS NOT NULL)
GROUP BY 1
