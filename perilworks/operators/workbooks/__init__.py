"""Validate configuration workbooks and derive a cycle's tasks from them."""
