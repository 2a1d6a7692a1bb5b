"""Transformations from the working table to the platform's account and location import rows."""
