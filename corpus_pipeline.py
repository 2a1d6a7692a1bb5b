"""Corpus pipeline that transforms raw documents into packed training sequences.

Each stage processes the full output of the previous stage and is materialized as Parquet before
the next one reads it. All but the last return the ``documents`` schema. See each stage's operator
for how it handles nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.llm.corpus import read_corpus_table
from perilworks.llm.exact_dedup import drop_exact_duplicates
from perilworks.llm.near_dedup import drop_near_copies
from perilworks.llm.packing import pack_best_fit
from perilworks.llm.pii import redact_personal_data
from perilworks.llm.quality_rules import drop_low_quality
from perilworks.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from perilworks.llm.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster linked by 80% five-word shingle similarity; blank texts are kept."""
    return drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``; null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids`` and position; null text is one EOS token."""
    pieces = build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = workspace.write(stage(spark, docs, sf_dir))
        if stage_index:
            workspace.discard(previous_docs)
    return docs
