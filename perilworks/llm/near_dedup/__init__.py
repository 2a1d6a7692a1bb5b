"""Near-duplicate detection using MinHash LSH, odd sketches and a final exact verification."""

from perilworks.llm.near_dedup.search import drop_near_copies, find_near_copies
from perilworks.llm.near_dedup.sketches import Similarity

__all__ = ["Similarity", "drop_near_copies", "find_near_copies"]
