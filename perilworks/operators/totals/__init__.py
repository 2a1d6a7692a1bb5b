"""Compute and reconcile control totals between stages of the exposure data pipeline."""
