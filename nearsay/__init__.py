"""Synonym-aware standing search over tables and streams of short posts, on Spark."""

__version__ = "0.1.0"
