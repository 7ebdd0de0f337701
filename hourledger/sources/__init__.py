"""Data sources and sinks: Parquet tables, CSV files, XML documents and databases."""
