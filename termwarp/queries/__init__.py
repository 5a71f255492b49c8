"""Built-in queries. Each takes a SparkSession and a directory containing the standard tables."""
