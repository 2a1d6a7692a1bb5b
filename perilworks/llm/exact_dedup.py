"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of potentially duplicated hashes. In the second, only matching rows
are shuffled and grouped by their full SHA-256 digest; all other rows bypass the shuffle.
A false positive costs one extra shuffled row and never changes the result.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null text is treated as empty, and texts are hashed in full regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, alias_columns
from perilworks.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from perilworks.llm.corpus import text_or_empty, row_as_struct
from perilworks.operators.relational import join_lookup
from perilworks.sources.scratch import materialize

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: ColumnOrName = "text") -> Column:
    """Return the lowercase hex SHA-256 digest of the normalized text."""
    return F.sha2(
        F.regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(
    docs: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest ID in the duplicate group, and is null only if all its IDs are null.
    Identical rows are each counted and get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    digests = materialize(docs.select("doc_id", text_digest().alias("text_sha256")))
    candidates, unique = _split_duplicate_candidates(
        digests, F.col("text_sha256"), max_filter_bytes
    )
    groups = candidates.groupBy("text_sha256").agg(
        *alias_columns(keep_id=F.min("doc_id"), group_size=F.count("*"))
    )
    singletons = unique.select(
        "*", *alias_columns(keep_id="doc_id", group_size=F.lit(1).cast("bigint"))
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return (
        join_lookup(candidates, groups, ["text_sha256"], "inner")
        .unionByName(singletons)
        .select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row with the smallest ``doc_id``.

    Null IDs sort last, and exactly one row is kept when IDs tie. Partial aggregation reduces a
    large group to one row per task before the shuffle.
    """
    candidates, unique = _split_duplicate_candidates(
        docs, text_digest(), max_filter_bytes
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    deduplicated = (
        candidates.select(
            row_as_struct(), *alias_columns(digest=text_digest(), precedence=sort_key)
        )
        .groupBy("digest")
        .agg(F.min_by("row", "precedence").alias("row"))
    )
    return unique.union(deduplicated.select("row.*"))


def _split_duplicate_candidates(
    df: DataFrame, digest: Column, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows whose digest is guaranteed to be unique."""
    key = F.xxhash64(digest)
    is_candidate = build_bloom_filter(
        df, key, repeated=True, max_bytes=max_bytes
    ).may_contain(key)
    return df.filter(is_candidate), df.filter(~is_candidate)
