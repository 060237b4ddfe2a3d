SELECT * FROM logs WHERE hour(invoice_ts) IN (8, 9, 10, 11)
