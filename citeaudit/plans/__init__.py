"""End-to-end jobs: each takes a SparkSession and a folder of input tables."""
