"""Business operators: DataFrames in, one DataFrame out, built from Spark's own expressions."""
