"""Retail demand analytics and 16-day sales forecasting on Apache Spark."""

__version__ = "0.1.0"
