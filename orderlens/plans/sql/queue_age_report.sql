, parked AS (
  SELECT l.*, (SELECT max(CAST(landed_at AS TIMESTAMP)) FROM order_feed) AS as_of
  FROM located l
  WHERE l.country_id IS NULL OR l.country_id NOT IN (SELECT country_id FROM country_names)
)
SELECT country_id,
       CASE WHEN invoice_ts IS NULL THEN 'unknown'
            WHEN epoch(as_of) - epoch(invoice_ts) < 86400 THEN 'under 1 day'
            WHEN epoch(as_of) - epoch(invoice_ts) < 3 * 86400 THEN '1-3 days'
            WHEN epoch(as_of) - epoch(invoice_ts) < 7 * 86400 THEN '3-7 days'
            ELSE '7 days or more' END AS age_bucket,
       count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices, min(invoice_ts) AS oldest_ts
FROM parked GROUP BY 1, 2
