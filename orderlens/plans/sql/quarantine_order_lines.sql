SELECT * FROM (
  SELECT o.*,
         CASE WHEN t.quantity IS NULL OR t.quantity <= 0 THEN 'bad_quantity'
              WHEN t.invoice_ts IS NULL THEN 'bad_time'
              WHEN NOT coalesce(regexp_full_match(trim(split_part(o.country, '-', 1)), '[+-]?[0-9]+'), false)
                   OR TRY_CAST(trim(split_part(o.country, '-', 1)) AS INTEGER) IS NULL THEN 'bad_location'
              WHEN o.customer_id IS NULL THEN 'missing_customer' END AS reason
  FROM order_feed o,
       LATERAL (SELECT CASE WHEN regexp_full_match(trim(o.quantity), '[+-]?[0-9]+')
                            THEN TRY_CAST(trim(o.quantity) AS INTEGER) END AS quantity,
                       try_strptime(o.invoice_date, '%d/%m/%Y %H:%M') AS invoice_ts) t)
WHERE reason IS NOT NULL
