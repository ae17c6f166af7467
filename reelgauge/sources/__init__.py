"""Readers and writers for Parquet directories, SQL dump files, JDBC databases, catalog tables and versioned tables."""
