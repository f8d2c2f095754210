"""A marketplace lakehouse on Spark that builds a star schema and reports from CSV extracts."""

__version__ = "0.1.0"
