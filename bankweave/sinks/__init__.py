"""Writers for Parquet, CSV, JSON documents, databases and incremental tables."""
