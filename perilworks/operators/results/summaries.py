"""Compare analysis-level results: settings, statistics and exceedance probability curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructField

from perilworks.functions.columns import (
    case_when,
    length_of,
    alias_columns,
    array_or_empty,
    named_struct,
)
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.relational import with_optimizer_barrier
from perilworks.operators.results.pairs import PAIR_KEY
from perilworks.operators.results.records import (
    EXTRA,
    MISSING,
    difference_struct,
    diff_fields,
)


def setting_differences(pairs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return one row per differing setting. Profiles and schemes are compared by name, not ID."""

    def diff_setting(field: StructField) -> Column:
        values = [F.col(side)[field.name] for side in ("prod", "test")]
        if not isinstance(field.dataType, AtomicType):
            values = [value["name"] for value in values]
        is_array = isinstance(field.dataType, ArrayType)
        formatted = [
            F.array_join(value, "|") if is_array else value.cast("string")
            for value in values
        ]
        return F.when(
            ~values[0].eqNullSafe(values[1]),
            named_struct(
                field=F.lit(field.name),
                prod_value=formatted[0],
                test_value=formatted[1],
            ),
        )

    differences = F.array(
        *map(diff_setting, analyses.schema["settings"].dataType.fields)
    )
    joined = _join_prod_and_test(pairs, analyses, F.col("settings"))
    return joined.select(*PAIR_KEY, F.inline(F.array_compact(differences)))


def statistic_differences(
    pairs: DataFrame,
    analyses: DataFrame,
    perspectives: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Return one row per mismatched position and field in the statistics arrays.

    If the array lengths differ, return a single 'record_count' row for that pair and perspective.
    """
    entry_type = analyses.schema["stats"].dataType.elementType
    fields = [field for field in entry_type.fields if field.name != "perspective"]
    stats = _get_entries_by_perspective(pairs, analyses, "stats", perspectives)
    zipped_stats = F.when(
        F.size("prod") == F.size("test"), F.arrays_zip("prod", "test")
    )
    entries = stats.select(
        *PAIR_KEY,
        "perspective",
        *alias_columns(
            prod_count=F.size("prod").cast("bigint"),
            test_count=F.size("test").cast("bigint"),
        ),
        F.posexplode_outer(zipped_stats).alias("position", "both"),
    ).select("*", "both.*")
    count_mismatch = F.array(
        difference_struct(F.lit("record_count"), F.lit(None), F.lit(None))
    )
    differences = F.when(
        F.col("prod_count") != F.col("test_count"), count_mismatch
    ).otherwise(diff_fields(fields, tolerance))
    return entries.select(
        *PAIR_KEY,
        "perspective",
        "position",
        F.inline(differences),
        "prod_count",
        "test_count",
    )


def compare_curves(
    pairs: DataFrame,
    analyses: DataFrame,
    perspectives: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Return one row per mismatched curve.

    For 'POINTS' findings, ``points`` contains every point outside the tolerance.
    """

    def get_last_curve_of_type(side: str) -> Column:
        matching_curves = F.filter(
            side, lambda curve: curve["ep_type"] == F.col("ep_type")
        )
        return F.try_element_at(matching_curves, F.lit(-1))

    ep_types = F.array_compact(F.array_union("prod.ep_type", "test.ep_type"))
    curves = (
        _get_entries_by_perspective(pairs, analyses, "ep_curves", perspectives)
        .withColumn("ep_type", F.explode(ep_types))
        .withColumns({side: get_last_curve_of_type(side) for side in ("prod", "test")})
    )
    series = {
        "return_period": F.col("prod.return_periods"),
        "prod_value": F.col("prod.position_values"),
        "test_value": F.col("test.position_values"),
    }
    zipped_points = F.slice(
        F.arrays_zip(*alias_columns(**series)),
        1,
        F.least(*map(length_of, series.values())),
    )
    mismatched_points = F.filter(
        zipped_points, lambda p: ~tolerance.agree(p["prod_value"], p["test_value"])
    )
    structural_mismatch = case_when(
        [
            (F.col("test").isNull(), MISSING),
            (F.col("prod").isNull(), EXTRA),
            (
                array_or_empty("prod.return_periods")
                != array_or_empty("test.return_periods"),
                "RETURN_PERIODS",
            ),
        ]
    )
    findings = with_optimizer_barrier(
        curves,
        finding=F.coalesce(structural_mismatch, F.lit("POINTS")),
        points=array_or_empty(F.when(structural_mismatch.isNull(), mismatched_points)),
    ).select(*PAIR_KEY, "perspective", "ep_type", "finding", "points")
    return findings.filter((F.col("finding") != "POINTS") | (F.size("points") > 0))


def _join_prod_and_test(
    pairs: DataFrame, analyses: DataFrame, value: Column
) -> DataFrame:
    prod = analyses.select(*alias_columns(prod_analysis="analysis_id", prod=value))
    test = analyses.select(*alias_columns(test_analysis="analysis_id", test=value))
    return (
        pairs.select(*PAIR_KEY).join(prod, "prod_analysis").join(test, "test_analysis")
    )


def _get_entries_by_perspective(
    pairs: DataFrame,
    analyses: DataFrame,
    array_column: str,
    perspectives: Sequence[str],
) -> DataFrame:
    """Return prod and test ``array_column`` entries per pair and perspective, preserving order."""

    def filter_by_perspective(side: str) -> Column:
        return F.filter(
            side, lambda entry: entry["perspective"] == F.col("perspective")
        )

    return (
        _join_prod_and_test(pairs, analyses, array_or_empty(array_column))
        .withColumn("perspective", F.explode(F.lit(list(perspectives))))
        .withColumns({side: filter_by_perspective(side) for side in ("prod", "test")})
    )
