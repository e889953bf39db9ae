"""Member engagement analytics on Spark: clean exported reports and link them into a single table."""

__version__ = "0.1.0"
