"""Reports that each take a SparkSession and a data directory and return a DataFrame."""
