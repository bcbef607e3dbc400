"""A PySpark data warehouse that loads JSON music-streaming data into a star schema for analytics."""

__version__ = "0.1.0"
