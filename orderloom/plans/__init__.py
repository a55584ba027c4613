"""Runnable batch jobs and queries. Each query takes a SparkSession and a data directory and returns a DataFrame."""
