SELECT e.invoice_no, e.customer_id, e.country, e.region, e.invoice_ts,
       CAST(sum(p.price) AS DECIMAL(31,5)) AS total_price
FROM priced p JOIN enriched e ON p.invoice_no = e.invoice_no
GROUP BY ALL
