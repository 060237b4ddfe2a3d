SELECT source_file, landed_at, count(*) AS n_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS n_bad_quantity,
       count(*) FILTER (WHERE invoice_ts IS NULL) AS n_bad_time,
       min(invoice_ts) AS min_invoice_ts, max(invoice_ts) AS max_invoice_ts
FROM (SELECT source_file, landed_at,
             CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END
               AS quantity,
             CAST(try_strptime(invoice_date, '%d/%m/%Y %H:%M') AS TIMESTAMP) AS invoice_ts
      FROM order_feed)
GROUP BY source_file, landed_at
