"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per source table. Queries that write data use a new
directory or database under ``spark.checkpoint.dir``; to persist tables across runs, call the jobs
with your own locations. Each companion ``<module>_sql`` defines the same results in DuckDB SQL,
written for clarity rather than speed, which the tests use as the reference implementation.
"""
