SELECT * FROM logs
WHERE invoice_ts >= TIMESTAMP '2026-03-15 08:00:00' AND invoice_ts <= TIMESTAMP '2026-03-15 12:00:00'
