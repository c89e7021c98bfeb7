"""Spark jobs for review sentiment analysis, topic summarization and service monitoring."""

__version__ = "0.1.0"
