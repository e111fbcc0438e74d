"""Data quality checks, source monitors and diagnostics. A check passes if it returns no rows."""
