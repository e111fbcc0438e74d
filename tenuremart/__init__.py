"""Account-lifecycle and active-user analytics on PySpark."""

__version__ = "0.1.0"
