"""Data sources: databases, Parquet exports, partition directories and the Spark catalog."""
