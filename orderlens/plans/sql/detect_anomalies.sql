SELECT * FROM anomalies
