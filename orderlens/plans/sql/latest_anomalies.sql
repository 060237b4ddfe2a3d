SELECT *, CAST(row_number() OVER (ORDER BY invoice_ts DESC NULLS LAST, invoice_no ASC NULLS LAST,
                                  stock_code ASC NULLS LAST) AS INTEGER) AS position
FROM anomalies
