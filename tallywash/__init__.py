"""Clean employee and order records and compute sales metrics on Apache Spark."""

__version__ = "0.1.0"
