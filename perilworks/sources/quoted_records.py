"""Splittable reader for text files with quoted multiline values.

Quotes inside values are escaped by doubling, so a line starts inside a quoted value if and only if
an odd number of quotes precedes it. Quotes are counted per file split, and a running sum over the
splits gives the quote state at the start of each one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, collect_sorted_list
from perilworks.operators.relational import join_lookup
from perilworks.sources.scratch import materialize

_SPLIT_KEYS = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``record`` without its line terminator, along with ``file`` and ``is_header``."""
    lines_df = _read_lines_with_quote_state(spark, path)
    is_start = F.col("inside") == 0
    has_odd_quotes = F.col("odd") == 1
    single_line_df = lines_df.filter(is_start & ~has_odd_quotes).select(
        "file", "is_header", *alias_columns(record="value")
    )
    starts_in_split = F.count_if(is_start).over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    )
    multiline_df = (
        lines_df.filter(~is_start | has_odd_quotes)
        .withColumn("number", F.col("opened_before") + starts_in_split)
        .groupBy("file", "number")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(
                collect_sorted_list("value", F.struct("split", "place")), "\n"
            ).alias("record"),
        )
    )
    records_df = single_line_df.unionByName(multiline_df.drop("number"))
    return records_df.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, flagging those that have an ``odd`` quote count or start ``inside`` quotes.

    ``opened_before`` counts the multiline records that start in earlier splits of the same file.
    """
    metadata_columns = alias_columns(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        place=F.monotonically_increasing_id(),
        odd=F.regexp_count("value", F.lit('"')) % 2,
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    parity = F.col("odd")
    state_columns = alias_columns(
        inside=(F.sum(parity).over(split_window) - parity) % 2,
        is_header=(F.col("split") == 0) & (F.row_number().over(split_window) == 1),
    )
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = materialize(
        raw_df.select("value", *metadata_columns).select("*", *state_columns)
    )

    # Lines with an odd quote count alternately open and close records, so n of them open ceil(n/2).
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(F.sum(parity).alias("odd"))
    offsets_df = splits_df.select(
        *_SPLIT_KEYS, (F.sum(parity).over(file_window) - parity).alias("odd_before")
    )
    return join_lookup(
        lines_df, materialize(offsets_df), _SPLIT_KEYS, "inner"
    ).withColumns(
        {
            "inside": (F.col("inside") + F.col("odd_before")) % 2,
            "opened_before": F.expr("(odd_before + 1) div 2"),
        }
    )
