"""Output sinks: Parquet tables, a relational database and a search index."""
