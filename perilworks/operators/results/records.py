"""Field-level comparison of production and test records by key, within a tolerance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from perilworks.functions.columns import case_when, named_struct
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.relational import with_optimizer_barrier, union_all

MISSING = "MISSING_IN_TEST"
EXTRA = "EXTRA_IN_TEST"
DIFFERENT = "DIFFERENT"


def compare_tables(
    prod: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    order_by: str,
    ignored: Sequence[str] = (),
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Diff two tables with ``diff_aligned_records``, excluding ``order_by`` and ``ignored`` columns."""
    fields = prod.drop(*keys, order_by, *ignored).columns
    sides = [
        df.select(*keys, order_by, *fields, F.lit(is_prod).alias("is_prod"))
        for df, is_prod in ((prod, True), (test, False))
    ]
    return diff_aligned_records(
        align_by_key(union_all(sides), keys, fields, order_by), tolerance
    )


def align_by_key(
    records: DataFrame, keys: Sequence[str], fields: Sequence[str], order_by: str
) -> DataFrame:
    """Return each key's latest ``prod`` and ``test`` records by ``order_by``, split on ``is_prod``.

    A single aggregation replaces two deduplications and a null-safe full outer join. Pass ``keys``
    in coarse-to-fine order.
    """
    record = F.struct(*fields)
    is_prod = F.col("is_prod")
    # This is a sort-based aggregation, which is fastest with the most selective key first.
    aligned = records.groupBy(*reversed(keys)).agg(
        F.max_by(record, F.when(is_prod, F.col(order_by))).alias("prod"),
        F.max_by(record, F.when(~is_prod, F.col(order_by))).alias("test"),
    )
    return aligned.select(*keys, "prod", "test")


def diff_aligned_records(aligned: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the mismatched rows from ``align_by_key``, with their ``finding`` and ``differences``."""
    fields = aligned.schema["prod"].dataType.fields
    prod, test = F.col("prod"), F.col("test")
    is_unmatched = prod.isNull() | test.isNull()
    compared = with_optimizer_barrier(
        aligned.filter(~prod.eqNullSafe(test)),
        finding=case_when(
            [(test.isNull(), MISSING), (prod.isNull(), EXTRA)], DIFFERENT
        ),
        differences=F.when(is_unmatched, F.array()).otherwise(
            diff_fields(fields, tolerance)
        ),
    )
    return compared.filter(
        (F.col("finding") != DIFFERENT) | (F.size("differences") > 0)
    )


def difference_struct(field: Column, prod_value: Column, test_value: Column) -> Column:
    """Build one element of a ``differences`` array. Values are null for non-numeric fields."""
    return named_struct(
        field=field,
        prod_value=prod_value.cast("double"),
        test_value=test_value.cast("double"),
    )


def diff_fields(fields: Sequence[StructField], tolerance: Tolerance) -> Column:
    """Return the fields that differ between the ``prod`` and ``test`` structs, sorted by name."""

    def diff_field(field: StructField) -> Column:
        values = [F.col("prod")[field.name], F.col("test")[field.name]]
        reported_values = (
            values if isinstance(field.dataType, NumericType) else [F.lit(None)] * 2
        )
        is_different = ~tolerance.agree(*values, field.dataType)
        return F.when(
            is_different, difference_struct(F.lit(field.name), *reported_values)
        )

    return F.array_compact(
        F.array(*map(diff_field, sorted(fields, key=lambda field: field.name)))
    )
