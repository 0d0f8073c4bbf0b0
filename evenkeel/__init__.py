"""Curation, serving and analysis of campus well-being surveys on Apache Spark."""

__version__ = "0.1.0"
