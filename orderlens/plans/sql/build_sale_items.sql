SELECT invoice_no, stock_code, product_name, quantity, price FROM priced
