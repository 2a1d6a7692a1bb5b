"""Comparison and aggregation of model run results."""
