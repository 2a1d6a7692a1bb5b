"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

Each dimension is quantised into equal-frequency cells, which determine a row's Hilbert index. Rows
are range-partitioned by that index into shards, and each shard into runs of one output file each.
Boundaries are computed on a narrow projection, so the texts are shuffled only once.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column, alias_columns, fill_null
from perilworks.llm.batches import configure_workers
from perilworks.llm.corpus import text_or_empty, row_as_struct
from perilworks.llm.ordering import add_prefix_sums
from perilworks.llm.workspace import Workspace

_SHARD_COLUMNS = ("shard", "run", "slot")
_SORT_KEY = ("curve", "tie")


def stored_size() -> Column:
    """Return a document's size in UTF-8 bytes, plus one byte for its separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points with ``bits`` bits per coordinate (Skilling, 2004)."""
    axes = [np.array(coordinate, np.int64) for coordinate in coordinates]
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_set = axis & mask > 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    index = np.zeros_like(axes[0])
    for mask in bit_masks:
        for axis in axes:
            index = index << 1 | (index & 1) ^ (axis & mask > 0)
    return index


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnOrName],
    num_shards: int,
    *,
    balance: str = "rows",
    file_bytes: int = 128 << 20,
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``shard``, ``run`` (output file id) and ``slot`` (zero-based index in shard).

    With ``balance="rows"`` shard row counts differ by at most one; with ``"bytes"`` each shard's
    size is within one document of the mean. Dimensions may be numbers, strings or dates. Nulls sort
    first, and a null text has size 1. Rows in the same cell are ordered by ``doc_id``, so a hot key
    is split across as many runs as needed. Only rows that share both cell and id are never split,
    which can skew shard sizes. Empty input produces empty output.
    """
    if balance not in ("rows", "bytes"):
        raise ValueError(f"balance must be 'rows' or 'bytes', not {balance!r}")
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("sharding needs a shard, and a curve index of 1 to 63 bits")
    configure_workers(docs.sparkSession)
    axes = {f"axis_{i}": column(dimension) for i, dimension in enumerate(dimensions)}
    tiebreaker = fill_null(F.col("doc_id").cast("bigint"), np.iinfo(np.int64).min)
    keyed_df = docs.select(
        row_as_struct(), *alias_columns(tie=tiebreaker, bytes=stored_size(), **axes)
    )
    with Workspace(docs.sparkSession) as workspace:
        narrow_df = workspace.write(keyed_df.drop("row"))
        totals = narrow_df.agg(
            *alias_columns(rows=F.count("*"), bytes=F.sum("bytes"))
        ).first()
        boundaries = [
            _compute_cell_boundaries(narrow_df, axis, totals["rows"], bits, workspace)
            for axis in axes
        ]
        curve_index = _hilbert_index_column(dict(zip(axes, boundaries)), bits)
        shard_id = _bucket_index(f"{balance}_before", num_shards, totals[balance])
        runs = _plan_runs(
            narrow_df.withColumn("curve", curve_index), shard_id, file_bytes, workspace
        )

    assigned_df = _assign_runs(keyed_df.withColumn("curve", curve_index), runs)
    run_row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy(*_SORT_KEY)
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _SHARD_COLUMNS
    ]
    return assigned_df.repartitionById(max(1, runs.num_rows), "run").select(
        *data_cols,
        "shard",
        "run",
        (F.col("first_slot") + run_row_number - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per run under a new ``output_dir`` and return the written table."""
    sharded_df.write.partitionBy("shard", "run").parquet(output_dir, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def compute_file_stats(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each file's row count and per-dimension ``min_`` and ``max_`` for file pruning."""
    agg_funcs = {"min": F.min, "max": F.max}
    stat_cols = [
        func(name).alias(f"{stat}_{name}")
        for name in dimensions
        for stat, func in agg_funcs.items()
    ]
    return sharded_df.groupBy("shard", "run").agg(
        F.count("*").alias("n_rows"), *stat_cols
    )


def _bucket_index(prefix_sum_expr: str, num_buckets: int, total: int | None) -> Column:
    """Map a prefix sum to one of ``num_buckets`` equal-width buckets spanning ``total``."""
    return F.expr(
        f"cast({prefix_sum_expr} AS decimal(38, 0)) * {num_buckets} div {total or 1}"
    ).cast("int")


def _compute_cell_boundaries(
    df: DataFrame, axis: str, n_rows: int, bits: int, workspace: Workspace
) -> pa.Table:
    """Compute the lower bound of each cell in one dimension from exact value counts."""
    value_counts = df.groupBy(F.col(axis).alias("value")).count()
    cumulative_df = add_prefix_sums(value_counts, ["value"], workspace, before="count")
    cell = _bucket_index("before + count div 2", 1 << bits, n_rows).alias("cell")
    lower_bounds = (
        cumulative_df.dropna(subset="value")
        .groupBy(cell)
        .agg(F.min("value").alias("lowest"))
    )
    return lower_bounds.toArrow().sort_by("cell")


def _hilbert_index_column(boundaries: Mapping[str, pa.Table], bits: int) -> Column:
    lookup_tables = [
        (table["lowest"].to_numpy(), np.append(0, table["cell"].to_numpy()))
        for table in boundaries.values()
    ]

    @F.arrow_udf("bigint")
    def compute_index(*axes: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(axes), len(axes[0])), np.int64)
        for coordinate, axis, (lower_bounds, cell_ids) in zip(
            coordinates, axes, lookup_tables
        ):
            values = axis.drop_null().to_numpy(zero_copy_only=False)
            is_not_null = axis.is_valid().to_numpy(zero_copy_only=False)
            coordinate[is_not_null] = cell_ids[
                np.searchsorted(lower_bounds, values, "right")
            ]
        return pa.array(hilbert_index(coordinates, bits))

    return compute_index(*boundaries)


def _plan_runs(
    df: DataFrame, shard_id: Column, file_bytes: int, workspace: Workspace
) -> pa.Table:
    """Return one row per output file, with its first sort key and global row offset."""
    key_totals = df.groupBy(*_SORT_KEY).agg(
        *alias_columns(rows=F.count("*"), bytes=F.sum("bytes"))
    )
    cumulative_df = add_prefix_sums(
        key_totals, _SORT_KEY, workspace, rows_before="rows", bytes_before="bytes"
    )
    first_row_aggs = [
        F.min_by(name, "rows_before").alias(name)
        for name in (*_SORT_KEY, "rows_before")
    ]
    runs = cumulative_df.groupBy(
        *alias_columns(shard=shard_id, file=F.expr(f"bytes_before div {file_bytes}"))
    )
    return runs.agg(*first_row_aggs).toArrow().sort_by("rows_before")


def _assign_runs(df: DataFrame, runs: pa.Table) -> DataFrame:
    """Add each row's ``run``, and that run's ``shard`` and ``first_slot``."""
    shard_ids = runs["shard"].to_numpy()
    row_offsets = runs["rows_before"].to_numpy()
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    first_keys = np.rec.fromarrays([runs[name].to_numpy() for name in _SORT_KEY])
    plan_bc = df.sparkSession.sparkContext.broadcast(
        (first_keys, shard_ids, first_slots)
    )

    @F.arrow_udf("run int, shard int, first_slot bigint")
    def lookup_run(curve_index: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        run_keys, run_shards, run_first_slots = plan_bc.value
        row_keys = np.rec.fromarrays([curve_index.to_numpy(), tiebreaker.to_numpy()])
        run_ids = np.searchsorted(run_keys, row_keys, "right").astype(np.int32) - 1
        fields = {
            "run": run_ids,
            "shard": run_shards[run_ids],
            "first_slot": run_first_slots[run_ids],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return df.withColumn("place", lookup_run(*_SORT_KEY)).select(
        "row", *_SORT_KEY, "place.*"
    )
