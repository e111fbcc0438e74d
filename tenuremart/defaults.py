"""Default dates. Jobs never read the system clock, so every run is reproducible."""

from datetime import date, timedelta

CALENDAR_START = date(2017, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Reporting date for the built-in queries, and the prediction cutoff for their models.
AS_OF = date(2024, 3, 31)
PREDICTION_CUTOFF = date(2024, 2, 1)

WEEK = timedelta(days=7)
