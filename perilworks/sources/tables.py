"""Readers for the input tables, each stored as a Parquet file or folder ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perilworks.sources.additions import ADDITIONS
from perilworks.sources.schemas import SCHEMAS
from perilworks.sources.store import Store


@dataclass(frozen=True)
class WithChanges:
    """An input in which tables stored by upstream jobs override input tables of the same name.

    Any job accepts an overlay in place of a folder. Reports then show the statuses merged by
    monitoring, totals include the sub-portfolios added by the split, and checks exclude the rows
    deleted by housekeeping.
    """

    data_dir: "Input"
    store: Store


Input = str | WithChanges


def read_table(spark: SparkSession, data_dir: Input, name: str) -> DataFrame:
    """Read a table with its declared schema; a folder may be partitioned by any of its columns."""
    df = read_stored_table(data_dir, name)
    base_dir = data_dir
    while isinstance(base_dir, WithChanges):
        base_dir = base_dir.data_dir
    if df is None:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")
    if name in ADDITIONS:
        additions_table, merge = ADDITIONS[name]
        additions_df = read_stored_table(data_dir, additions_table)
        return df if additions_df is None else merge(df, additions_df)
    return df


def read_tables(spark: SparkSession, data_dir: Input, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_table(data_dir: Input, name: str) -> DataFrame | None:
    """Read table ``name`` from the outermost overlay that contains it, or return None."""
    if not isinstance(data_dir, WithChanges):
        return None
    if name in data_dir.store:
        return data_dir.store.read(name)
    return read_stored_table(data_dir.data_dir, name)
