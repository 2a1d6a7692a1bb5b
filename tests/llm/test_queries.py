"""Integration tests for the operators and the pipeline on the test corpus."""

import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perilworks.llm import queries
from perilworks.llm.corpus import SCHEMAS, read_corpus_table
from perilworks.llm.sql import load_sql_queries
from perilworks.sources.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize("name", sorted(load_sql_queries()))
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{view}.parquet"))).create_view(
                view
            )
        expected = connection.sql(load_sql_queries()[name]).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_sharding_preserves_every_text(spark, data_dir):
    docs = collect_sorted_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in docs
    ]
    shards = queries.hilbert_shards(spark, data_dir)
    assert collect_sorted_tuples(shards, "doc_id", "size", "text_crc32") == expected


def test_rule_and_knn_predictions_agree_with_held_out_labels(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    labels = read_corpus_table(spark, tables_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    rule_results = queries.quality_verdicts(spark, tables_dir).filter("NOT base_failed")
    knn_results = queries.quality_scores(spark, tables_dir).filter("held_out")
    for predictions in (
        rule_results.withColumn("predicted", F.col("kept").cast("int")),
        knn_results,
    ):
        pass_rates = dict(
            predictions.join(labels, "doc_id")
            .groupBy("label")
            .avg("predicted")
            .collect()
        )
        assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_each_stage_processes_previous_stage_output(spark, table, prose):
    # The email address is synthetic.
    text = prose(1, 300)
    pii_text = prose(2, 60) + " Write to jo@example.com."
    texts = [
        text,
        text.replace(" ", "  "),
        text + " And more.",
        pii_text,
        "$$$ " * 50,
        None,
    ]
    rows = [
        (n, body, None, None, len(body or ""), "extra") for n, body in enumerate(texts)
    ]
    docs = table([*rows, rows[0]], f"{SCHEMAS['documents']}, row string")
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ["00123", "023", "03", "03"]
    ):
        result = materialize(stage(spark, docs, ""))
        assert result.schema == docs.schema and collect_sorted_tuples(
            result, "doc_id"
        ) == [(int(n),) for n in expected_ids]
        docs = result
    redacted = pii_text.replace("jo@example.com", "[EMAIL]")
    assert collect_sorted_tuples(docs, "n_chars", "text") == [
        (len(redacted), redacted),
        (len(text), text),
    ]
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(packed) == 2 and len({piece.sequence_id for piece in packed}) == 1


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    table([], SCHEMAS["documents"]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
