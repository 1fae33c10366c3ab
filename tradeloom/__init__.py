"""Trade ingestion, bitemporal history and market analytics on PySpark."""

__version__ = "0.1.0"
