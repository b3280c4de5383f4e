"""Evaluation metrics, train/test splitting and data quality checks."""
