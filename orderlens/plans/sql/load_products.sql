SELECT * FROM prices
