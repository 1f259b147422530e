"""Jobs: read the landed tables, compose operators, return or store results.

Each job function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
input tables as ``<name>.parquet``.
"""
