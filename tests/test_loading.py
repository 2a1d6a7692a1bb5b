"""Test loading of source files, scripts and databases. All malformed records are synthetic."""

import csv
import random
import uuid

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from perilworks.plans import totals
from perilworks.sources import delimited
from perilworks.sources.tables import read_table
from tests.support import timestamp_at, collect_sorted_tuples

HEADER = "period\tLOCNUM\tStreet\tState\tZipCode\tLatitude\tCV4VAL\tInceptDate\tYearBuilt\tNote"


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text('a é,#"\\\t\r\n\0', min_size=1), min_size=20, max_size=60))
@example(
    ['"', '""', "\\", '\\"', "\r", "\r\n", " x ", "#x", "NULL", 'a\0"b', "y" * 50_000]
)
def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    output_dir = str(tmp_path_factory.mktemp("text") / "out")
    records = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(records, "first string, number int, last string")
    delimited.write_delimited(df, output_dir)
    actual = delimited.read_delimited(spark, [output_dir], df.schema).collect()
    assert sorted(map(tuple, actual)) == sorted(records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_database_dump_reads_multiline_values_across_input_splits(
    spark, tmp_path, configure, line_end
):
    rng, tokens = random.Random(5), [
        "a",
        "é",
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.choice([1, 9, 900]))) for _ in range(60)]
    with (path := tmp_path / "dump.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "text"), *enumerate(texts)]
        )
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
    df = delimited.read_database_dump(spark, str(path), "id int, text string")
    assert collect_sorted_tuples(df) == [
        (row_id, text, None) for row_id, text in enumerate(texts)
    ]
