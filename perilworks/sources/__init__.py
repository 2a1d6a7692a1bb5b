"""Readers and writers for input tables, delimited files, databases, scripts and stored results."""
