"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the Parquet tables defined in `gridheat.sources.tables`. Queries use the default study
area and period, and skip rows whose required string fields are null or malformed. Rows are not deduplicated
unless a query says otherwise. Queries that write files use a new directory under
`spark.checkpoint.dir` and return the written data; to choose the output paths, use `gridheat.jobs` and
`gridheat.streaming` directly.
"""
