"""Spark data pipelines for a property insurer's catastrophe modelling."""

__version__ = "0.1.0"
