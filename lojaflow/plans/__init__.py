"""Runnable jobs. Each ``run_*`` function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Some modules also hold SQL text named after what it computes: an independent statement of the same result over
views named like the tables, used by the test-suite to check the Spark job with DuckDB.
"""
