SELECT * FROM sale_item_history WHERE stock_code IN (SELECT stock_code FROM batch)
