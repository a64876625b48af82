"""Skew-resistant Spark jobs and operators for data with hot keys."""

__version__ = "0.1.0"
