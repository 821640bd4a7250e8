"""Data sources and sinks: Parquet tables, message topics, a relational database and a chat service."""
