"""Mutual friends and other social-network analytics as PySpark jobs."""

__version__ = "0.1.0"
