"""Spark ML models trained on the logs."""
