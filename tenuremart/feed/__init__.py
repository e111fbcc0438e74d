"""Raw feed ingestion: JSON lines are validated before they are loaded into the logs."""
