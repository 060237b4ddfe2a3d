SELECT * FROM prices WHERE price_date IS NOT NULL
