"""The core models: staging, status history, account dimension, calendar and daily metrics."""
