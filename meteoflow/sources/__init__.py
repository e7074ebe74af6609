"""Readers and writers: Parquet tables, message topics, JDBC tables and the weather API."""
