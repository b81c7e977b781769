"""Data sources and sinks: tables, CSV files, topics, databases and search indexes."""
