"""Clickstream and access-log analytics for an online store, built on PySpark."""

__version__ = "0.1.0"
