"""Reconcile two sets of control totals and summarize the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import TOTAL_TYPE, total
from perilworks.functions.columns import alias_columns
from perilworks.operators.relational import create_literal_df, union_all
from perilworks.operators.totals.attributes import (
    ALL_ATTRIBUTES,
    FLOOD_ONLY_ATTRIBUTES,
    is_flood,
    extract_peril,
)

MATCH = "MATCH"
MISMATCH = "MISMATCH"
MISSING = "MISSING"


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str] = ALL_ATTRIBUTES,
) -> DataFrame:
    """Return both values, their difference (right minus left) and a status per key and attribute.

    The last key identifies the group; flood-only attributes are compared only for flood groups.
    Rows with duplicate keys are summed within each input.
    """
    combined = union_all(
        [
            left.withColumn("is_left", F.lit(True)),
            right.withColumn("is_left", F.lit(False)),
        ]
    )
    values = [F.col(name).cast(TOTAL_TYPE).alias(name) for name in attributes]
    unpivoted = combined.unpivot(
        [*keys, "is_left"], values, "attribute", "value"
    ).filter(is_flood(keys[-1]) | ~F.col("attribute").isin(*FLOOD_ONLY_ATTRIBUTES))
    comparison = unpivoted.groupBy(*keys, "attribute").agg(
        total(F.when(F.col("is_left"), F.col("value"))).alias("left_value"),
        total(F.when(~F.col("is_left"), F.col("value"))).alias("right_value"),
    )
    difference = (F.col("right_value") - F.col("left_value")).cast(TOTAL_TYPE)
    status = (
        F.when(difference.isNull(), MISSING)
        .when(difference == 0, MATCH)
        .otherwise(MISMATCH)
    )
    return comparison.withColumns({"difference": difference, "status": status})


def summarize_reconciliation(comparison: DataFrame) -> DataFrame:
    """Return one row with the compared and unmatched value counts and an ``all_matched`` flag."""
    unmatched_count = F.count_if(F.col("status") != MATCH)
    return comparison.agg(
        *alias_columns(
            figures=F.count("*"),
            unmatched=unmatched_count,
            all_matched=unmatched_count == 0,
        )
    )


def pivot_differences(details: DataFrame) -> DataFrame:
    """Pivot to one row per ``check_name`` and ``name``, with a difference column per attribute.

    Missing values have a null difference and do not affect the status; they are reported in
    ``missing_count``.
    """
    difference = F.col("difference")
    differences = {
        f"{name}_diff": F.max(F.when(F.col("attribute") == name, difference))
        for name in ALL_ATTRIBUTES
    }
    return details.groupBy("check_name", "name").agg(
        *alias_columns(
            peril=extract_peril("name"),
            is_flood=is_flood("name"),
            **differences,
            status=F.when(F.bool_or(difference != 0), MISMATCH).otherwise(MATCH),
            missing_count=F.count_if(F.col("status") == MISSING),
        )
    )


def count_outcomes(details: DataFrame, check_names: Sequence[str]) -> DataFrame:
    """Count matched, mismatched and incomplete names per check, split by flood and non-flood."""
    status = F.col("status")
    outcome = (
        F.when(F.bool_or(status.isin(MISMATCH, "FAIL")), "mismatched")
        .when(F.bool_or(status == MISSING), "incomplete")
        .otherwise("matched")
    )
    outcomes_df = details.groupBy("check_name", "name").agg(outcome.alias("outcome"))
    group_keys = [(name, flood) for name in check_names for flood in (False, True)]
    placeholders = create_literal_df(
        details.sparkSession, group_keys, "check_name string, is_flood boolean"
    )
    counts = {
        name: F.count_if(F.col("outcome") == name)
        for name in ("matched", "mismatched", "incomplete")
    }
    total_count = F.count("outcome")
    return (
        union_all([outcomes_df.withColumn("is_flood", is_flood("name")), placeholders])
        .groupBy("check_name", "is_flood")
        .agg(
            *alias_columns(
                units=total_count,
                **counts,
                all_matched=counts["matched"] == total_count,
            )
        )
    )
