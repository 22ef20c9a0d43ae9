"""A payment warehouse and client-risk toolkit for Apache Spark."""

__version__ = "0.2.0"
