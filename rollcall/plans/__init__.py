"""Batch jobs.

Each job provides a DataFrame transform and a ``(spark, data_dir)`` entry point that runs the
transform on the tables in a data directory.
"""
