"""Ratings preparation, analytics and recommendation jobs on Apache Spark."""

__version__ = "0.1.0"
