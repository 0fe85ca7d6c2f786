"""End-to-end jobs and reports.

Each takes a Spark session and its input tables, either as a directory of Parquet tables or as a
mapping of names to DataFrames, and returns a DataFrame. Jobs that write output accept output
directories as additional arguments, defaulting to new directories under ``spark.checkpoint.dir``.
"""
