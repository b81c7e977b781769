"""Spark batch, streaming and machine learning jobs for taxi trip records."""

__version__ = "0.1.0"
