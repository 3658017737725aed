"""I/O for source tables, the catalog and stored Parquet tables."""
