"""Queries that run each operator on a full corpus table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.llm.corpus import read_corpus_table, text_or_empty, get_tokenizer_path
from perilworks.llm.exact_dedup import find_exact_duplicates
from perilworks.llm.near_dedup import Similarity, find_near_copies
from perilworks.llm.packing import pack_best_fit
from perilworks.llm.pieces import decode_texts, encode_texts
from perilworks.llm.pii import find_personal_data
from perilworks.llm.pii.kinds import BASE_PII_TYPES
from perilworks.llm.quality_classifier import score_quality, train_neighbour_classifier
from perilworks.llm.quality_rules import evaluate_quality
from perilworks.llm.sharding import assign_shards, stored_size, write_shards
from perilworks.llm.suffix_dedup import remove_repeats
from perilworks.llm.token_pieces import tokenize_into_pieces
from perilworks.llm.warc import archive_pages, restore_pages
from perilworks.llm.warc.pages import payload_digest
from perilworks.sources.scratch import new_scratch_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NUM_SHARDS = 16


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and a hash of the decoded text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    decoded = decode_texts(
        encode_texts(_read_documents(spark, data_dir), model_path), model_path
    )
    summary_cols = alias_columns(
        n_tokens=F.size("ids").cast("bigint"), decoded_sha256=F.sha2("text", 256)
    )
    return decoded.select("doc_id", "ids", *summary_cols)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks no longer than one training sequence."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT, by_word=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum replacing its ids."""
    chunks = build_training_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    chunk_metadata = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(chunk_metadata, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals and whether it passes the quality rules."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(_read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality", "objections"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    classifier = train_neighbour_classifier(
        docs, train_labels.withColumnRenamed("quality", "label")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_quality(docs, classifier).select(
        "doc_id",
        *alias_columns(held_out=is_held_out, score="score", predicted=predicted),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row-balanced shards clustered by language, source and size; return the assignments."""
    sharded_df = assign_shards(
        _read_documents(spark, data_dir), ["lang", "source", "n_chars"], NUM_SHARDS
    )
    return write_shards(sharded_df, new_scratch_path(spark)).select(
        "doc_id",
        *alias_columns(
            size=stored_size(), text_crc32=F.crc32(text_or_empty()), law=F.lit("rows")
        ),
        *alias_columns(
            shard="shard", slot="slot", grown_shard=F.lit(None).cast("int"), run="run"
        ),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a hash of the remaining text."""
    zero = F.lit(0).cast("bigint")
    return remove_repeats(_read_documents(spark, data_dir), 200).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        *alias_columns(
            n_spans=F.size("removed").cast("bigint"), kept_sha256=F.sha2("kept", 256)
        ),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each payload's size and digest."""
    archive_dir = new_scratch_path(spark)
    payload = F.col("payload")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    summary_cols = {
        "payload_bytes": F.octet_length(payload).cast("bigint"),
        "payload_digest": payload_digest(payload),
    }
    pages = restore_pages(spark, archive_dir, **summary_cols)
    return pages.select("page_id", *summary_cols, "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and hash, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(type_name: str) -> Column:
        return F.size(
            F.filter(base_spans, lambda span: span["kind"] == type_name)
        ).cast("bigint")

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in BASE_PII_TYPES
        ],
        *alias_columns(
            base_sha256=F.sha2(format_spans(base_spans), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at an 85% shingle similarity threshold."""
    return find_near_copies(_read_documents(spark, data_dir), Similarity(percent=85))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
