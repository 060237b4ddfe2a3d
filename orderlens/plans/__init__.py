"""Jobs over a feed folder: each function takes a SparkSession and the folder
holding the feed tables, and returns the DataFrame its job produces."""
