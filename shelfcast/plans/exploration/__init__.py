"""Exploratory data analysis of the raw source tables and engineered features."""
