"""Spark jobs that load crawled property listings into a warehouse with price and status history."""

__version__ = "0.1.0"
