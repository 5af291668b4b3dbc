"""Storage for job outputs: plain Parquet, CSV and JSON folders on any Hadoop file system."""
