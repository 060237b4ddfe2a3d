SELECT invoice_no, stock_code, n_frame, median_quantity FROM scored
