SELECT DISTINCT * FROM sale_item_history
