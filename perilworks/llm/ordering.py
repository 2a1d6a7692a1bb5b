"""Global prefix sums and ranks without a single-partition sort.

Rows are range-partitioned and sorted within partitions. Each task scans its own partition, and one
summary row per partition provides the offsets that turn local values into global ones.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perilworks.functions.columns import ColumnOrName, typed_literal
from perilworks.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    map_partitions,
    lengths_to_offsets,
)
from perilworks.llm.workspace import Workspace


def add_prefix_sums(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    workspace: Workspace,
    drop: Sequence[str] = (),
    **sum_cols: str,
) -> DataFrame:
    """Add an exclusive prefix sum for each ``output_column="integer_column"`` keyword argument.

    The columns in ``drop`` are used only for sorting and are not written.
    """

    def compute_local_sums(batches: Batches) -> Iterator[Columns]:
        running_totals = dict.fromkeys(sum_cols, 0)
        for batch in batches:
            columns = batch_to_columns(batch)
            for name, input_col in sum_cols.items():
                sums = running_totals[name] + lengths_to_offsets(
                    batch[input_col].to_numpy()
                )
                columns[name], running_totals[name] = sums[:-1], sums[-1]
            yield columns

    scanned_df = _scan_partitions(
        _range_partition_and_sort(rows, order).drop(*drop),
        compute_local_sums,
        sum_cols,
        workspace,
    )
    stats = _collect_partition_stats(
        scanned_df,
        [F.sum(input_col).alias(name) for name, input_col in sum_cols.items()],
    )
    partition_ids = [row["_slice"] for row in stats]
    global_sums = {
        name: F.col(name)
        + _partition_offset(
            dict(zip(partition_ids, lengths_to_offsets([row[name] for row in stats])))
        )
        for name in sum_cols
    }
    return scanned_df.withColumns(global_sums).drop("_slice")


def add_dense_rank(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    output_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add a zero-based dense rank ordered by ``keys``, which must be non-null integer columns.

    The ``tiebreakers`` columns spread a hot key across partitions to avoid skew.
    """

    def compute_local_ranks(batches: Batches) -> Iterator[Columns]:
        last_key, last_rank = None, 0
        for batch in batches:
            values = np.stack([batch[key].to_numpy() for key in keys])
            key_diffs = np.diff(
                values, prepend=values[:, :1] if last_key is None else last_key
            )
            ranks = last_rank + np.cumsum(key_diffs.any(axis=0))
            last_key, last_rank = values[:, -1:], ranks[-1]
            yield batch_to_columns(batch) | {output_col: ranks}

    scanned_df = _scan_partitions(
        _range_partition_and_sort(rows, [*keys, *tiebreakers]),
        compute_local_ranks,
        [output_col],
        workspace,
    )
    boundary_aggregates = [
        F.array(*[F.min_by(key, output_col) for key in keys]).alias("first_key"),
        F.array(*[F.max_by(key, output_col) for key in keys]).alias("last_key"),
        F.max(output_col).alias("last_rank"),
    ]
    offsets, last_key, last_rank = {}, None, -1
    for row in _collect_partition_stats(scanned_df, boundary_aggregates):
        offsets[row["_slice"]] = offset = last_rank + (row["first_key"] != last_key)
        last_key, last_rank = row["last_key"], offset + row["last_rank"]
    return scanned_df.withColumn(
        output_col, F.col(output_col) + _partition_offset(offsets)
    ).drop("_slice")


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _scan_partitions(
    rows: DataFrame,
    scan_fn: Callable[[Batches], Iterator[Columns]],
    added_cols: Iterable[str],
    workspace: Workspace,
) -> DataFrame:
    """Apply ``scan_fn`` to each partition and tag the rows with their partition id.

    The result is materialised because range boundaries are sampled and could change if recomputed.
    """
    schema = StructType(
        [*rows.schema, *[StructField(name, LongType()) for name in added_cols]]
    )
    scanned_df = map_partitions(rows, scan_fn, schema)
    return workspace.write(scanned_df.withColumn("_slice", F.spark_partition_id()))


def _collect_partition_stats(
    scanned_df: DataFrame, aggregates: Sequence[Column]
) -> list[Row]:
    return sorted(scanned_df.groupBy("_slice").agg(*aggregates).collect())


def _partition_offset(offsets_by_id: Mapping[int, int]) -> Column:
    offsets = [
        int(offsets_by_id.get(partition_id, 0))
        for partition_id in range(max(offsets_by_id, default=0) + 1)
    ]
    return typed_literal(offsets, "array<bigint>")[F.col("_slice")]
