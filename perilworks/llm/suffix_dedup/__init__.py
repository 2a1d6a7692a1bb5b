"""Substring deduplication using a suffix array built with the difference-cover algorithm."""

from perilworks.llm.suffix_dedup.repeats import remove_repeats

__all__ = ["remove_repeats"]
