"""Forecasting models, from rule-based baselines to neural networks, and their training and inference jobs."""
