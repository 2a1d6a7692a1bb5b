"""Finding and redacting personal data with built-in functions only."""

from perilworks.llm.pii.spans import find_personal_data, redact_personal_data

__all__ = ["find_personal_data", "redact_personal_data"]
