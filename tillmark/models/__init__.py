"""Churn, customer lifetime value and clustering models, and their evaluation metrics."""
