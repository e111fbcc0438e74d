"""Deterministic surrogate keys. They depend only on the natural key, so are stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def account_key(account_id: Column | str, valid_from_at: Column | str) -> Column:
    """Return an account period's key: hex MD5 of the ID and start time, or null if either is null."""
    return F.md5(F.concat(account_id, F.date_format(valid_from_at, KEY_TIME_FORMAT)))


def user_key(user_id: Column | str) -> Column:
    """Return a user's key: hex SHA-256 of the ID."""
    return F.sha2(user_id, 256)
