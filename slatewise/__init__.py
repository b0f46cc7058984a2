"""Slatewise: session analytics and search-result ranking on Apache Spark."""

__version__ = "0.1.0"
