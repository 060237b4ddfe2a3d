SELECT * FROM logs
