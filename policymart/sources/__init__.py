"""Data sources and sinks: feed files, Parquet directories, catalog tables and JDBC."""
