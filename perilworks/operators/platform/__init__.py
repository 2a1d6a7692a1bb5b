"""Operators for the modelling platform's exposure databases and inventory."""
