"""Wayline: analytics for vehicle-position feeds, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
