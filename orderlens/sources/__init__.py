"""Reading feeds and writing tables: Parquet feed folders, landed CSV files, sinks and JDBC."""
