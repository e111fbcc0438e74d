"""Raw source readers and Parquet table storage."""
