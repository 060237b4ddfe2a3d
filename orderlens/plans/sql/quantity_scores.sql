SELECT stock_code, invoice_no, product_name, quantity, invoice_ts, customer_id,
       median_quantity, stddev_quantity, quantity_deviation
FROM scored
