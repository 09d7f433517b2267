"""Readers and writers for Parquet directories, relational databases, the catalog and the shared workspace."""
