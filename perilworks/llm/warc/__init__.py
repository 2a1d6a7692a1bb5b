"""Spark data source for reading and writing web archives (WARC 1.0 and 1.1)."""

from perilworks.llm.warc.pages import archive_pages, restore_pages
from perilworks.llm.warc.source import read_warc, write_warc

__all__ = ["archive_pages", "read_warc", "restore_pages", "write_warc"]
