"""Significance tests for sales drivers."""
