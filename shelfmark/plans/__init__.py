"""Named queries. Each takes a SparkSession and the directory containing the catalogue's tables."""
