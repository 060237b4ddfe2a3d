SELECT e.invoice_no, e.stock_code, e.quantity, e.customer_id, e.location, e.invoice_ts, e.country, e.region
FROM enriched e
WHERE NOT EXISTS (SELECT 1 FROM prices p
                  WHERE p.stock_code = e.stock_code AND p.price_date = CAST(e.invoice_ts AS DATE))
