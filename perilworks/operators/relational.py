"""General-purpose DataFrame operations that tolerate skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.functions.columns import (
    ColumnOrName,
    all_of,
    typed_literal,
    alias_columns,
    named_struct,
)
from perilworks.sources.scratch import materialize


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers."""
    col_names = StructType.fromDDL(schema).names
    entries = typed_literal(
        [dict(zip(col_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_columns(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Select exactly the columns of ``target``, filling missing ones with null."""
    return union_all([target.limit(0), rows]).select(target.columns)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to their declared types."""
    return rows.select(
        [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
    )


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``other``, preserving column order."""
    return rows.join(other, key, "left_anti").select(rows.columns)


def update(rows: DataFrame, where: Column, **values: Column) -> DataFrame:
    """Set columns to ``values`` in the rows that match ``where``."""
    updates = {
        name: F.when(where, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return rows.withColumns(updates)


def with_optimizer_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a barrier so that downstream steps do not recompute them.

    The optimizer inlines an expression into each filter that uses it, but not across a generator.
    """
    computed = rows.withColumn("_computed", named_struct(**columns))
    return computed.select(*rows.columns, F.inline(F.array("_computed")))


def explode_by_conditions(
    rows: DataFrame, output_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's key in ``output_col``.

    This evaluates any number of overlapping filters in a single scan.
    """
    # Use a separate projection so that the conditions' common subexpressions are evaluated once.
    tagged = rows.withColumn(
        output_col,
        F.array(*[F.when(condition, tag) for tag, condition in conditions.items()]),
    )
    return tagged.withColumn(output_col, F.explode_outer(output_col)).filter(
        F.col(output_col).isNotNull()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table on potentially skewed keys, using null-safe equality.

    A plain join shares its partitioning with an upstream or downstream aggregation on the same
    keys, which stops adaptive query execution (AQE) from splitting skewed partitions. Null-safe
    keys get their own shuffle, which AQE can split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``other``. The key may be skewed."""
    return join_lookup(rows, other.select(key), [key], "left_semi")


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag for whether a row's keys exist in ``other``. Null keys never match."""
    distinct_keys = (
        other.select(*keys).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return join_lookup(rows, distinct_keys, keys).fillna({flag_col: False})


def get_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[str],
) -> DataFrame:
    """Return the ``values`` of the last row per key, ordered by ``order_by``.

    Unlike a window function, this allows partial aggregation before the shuffle.
    """
    last_row = F.max_by(F.struct(*values), F.struct(*order_by)).alias("_last")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def get_first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, distinct: bool = False
) -> DataFrame:
    """Return the first ``n`` rows per key or, if ``distinct``, all rows with the first ``n`` values.

    Spark applies the limit before the shuffle if ``n`` is within windowGroupLimitThreshold.
    Above that threshold, keys are salted and the limit is first applied to each salt bucket.
    """

    def limit_per_group(df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.dense_rank() if distinct else F.row_number()
        window = Window.partitionBy(*keys, *salt).orderBy(order_by)
        ranked = df.withColumn("_rank", rank.over(window))
        return ranked.filter(F.col("_rank") <= n).drop("_rank")

    get_conf = rows.sparkSession.conf.get
    if n > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = int(get_conf("spark.sql.shuffle.partitions"))
        rows = limit_per_group(rows, F.pmod(F.hash(order_by), F.lit(num_buckets)))
    return limit_per_group(rows)


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows evenly and sort them by ``order_by``, which must have no ties.

    Adds ``_slice``, the partition id, and ``_place``, which is consecutive within a partition. A
    large group spans many partitions. The result is materialized because range boundaries are
    sampled and would change on recomputation.
    """
    position_cols = alias_columns(
        _slice=F.spark_partition_id(), _place=F.monotonically_increasing_id()
    )
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.select("*", *position_cols))


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per ``within`` group. ``order_by`` must have no ties.

    A window would sort a whole group in one task. Instead, each partition from
    ``range_partition_and_sort`` is offset by the row count of the preceding partitions.
    """
    partitioned = range_partition_and_sort(rows, [*within, *order_by])
    partition_stats = partitioned.groupBy(*within, "_slice").agg(
        *alias_columns(size=F.count("*"), last_place=F.max("_place"))
    )
    if within:
        running_count = F.sum("size").over(
            Window.partitionBy(*within).orderBy("_slice")
        )
        offsets = partition_stats.select(
            *within,
            "_slice",
            *alias_columns(_shift=running_count - F.col("last_place")),
        )
        with_offsets = join_lookup(partitioned, offsets, [*within, "_slice"], "inner")
    else:
        with_offsets = partitioned.withColumn(
            "_shift", _compute_global_offsets(partition_stats)[F.col("_slice")]
        )
    numbered = with_offsets.withColumn(output_col, F.col("_place") + F.col("_shift"))
    return numbered.drop("_slice", "_place", "_shift")


def _compute_global_offsets(partition_stats: DataFrame) -> Column:
    """Return a literal array of row number offsets, indexed by partition id.

    Only one row per partition is collected, regardless of data size.
    """
    sorted_stats = sorted(partition_stats.collect(), key=lambda row: row["_slice"])
    offsets = [0] * (sorted_stats[-1]["_slice"] + 1 if sorted_stats else 1)
    for row, running_count in zip(
        sorted_stats, accumulate(row["size"] for row in sorted_stats)
    ):
        offsets[row["_slice"]] = running_count - row["last_place"]
    return typed_literal(offsets, "array<bigint>")
