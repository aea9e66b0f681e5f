"""Bike-share trip analytics on Spark: from ZIP archives and raw tables to reports and models."""

__version__ = "0.1.0"
