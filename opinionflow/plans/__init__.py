"""Batch jobs. Each public job takes a SparkSession and the input table directory and returns a DataFrame."""
