"""Job output storage: Parquet tables on any file system that Spark can write to."""
