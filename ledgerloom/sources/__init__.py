"""Data sources and storage: input table definitions, file system access and keyed tables."""
