"""Compute totals over the account-location join of import rows without materializing it.

The platform joins account rows to location rows on account number, so a number that occurs k times
on both sides fans out to k * k rows. This module pre-aggregates each side by account number and
weights it by the other side's row count, so the join cost is independent of k.

``link_tables`` and ``link_exposures`` both return one row per period, program, label combination
and ``unit``, with the joined row count (``pairs``), the account number count (``numbers``) and the
sum of each attribute over the joined rows. An account number that may occur under multiple labels
gets its own ``unit``; all others share a null ``unit`` per label combination.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.amounts import TOTAL_TYPE, add, total, totals, zero_total
from perilworks.functions.columns import alias_columns, fill_null
from perilworks.functions.text import fold
from perilworks.operators.imports.fields import (
    DEDUCTIBLE_FIELDS,
    LIMIT_FIELDS,
    VALUE_FIELDS,
)
from perilworks.operators.imports.programs import Program
from perilworks.operators.imports.sites import build_site_accounts_with_terms
from perilworks.sources.scratch import materialize

# The import fields summed for each attribute. Fields missing from a table are treated as 0.
ACCOUNT_TERMS = {
    "policy_premium": ("blanpreamt",),
    "attachment_point": ("undcovamt",),
    "policy_deductible": ("blandedamt",),
    "policy_limit": ("blanlimamt", "cov1limit", "cov2limit"),
    "policy_sublimit": ("cond1limit",),
}
LOCATION_TERMS = {
    "replacement_value": VALUE_FIELDS,
    "location_limit": (*LIMIT_FIELDS, "combinedlim"),
    "location_deductible": (*DEDUCTIBLE_FIELDS, "siteded"),
}

_AMOUNT_COLUMNS = (*ACCOUNT_TERMS, *LOCATION_TERMS)
# Account numbers share a common prefix, so sorting is much faster with their hash as the first key.
_ACCOUNT_JOIN_KEY = ("number_hash", "account_key", "date_value", "program")


def attribute_amounts(
    df: DataFrame, terms: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Build a row-level amount expression for each attribute in ``terms``."""
    available_columns = set(df.columns)
    fields_by_attribute = {
        name: [f for f in fields if f in available_columns]
        for name, fields in terms.items()
    }
    return {
        name: add(*fields) if fields else zero_total()
        for name, fields in fields_by_attribute.items()
    }


def link_tables(
    accounts: DataFrame, locations: DataFrame, labels: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate and join accounts and locations. ``labels`` are evaluated on the accounts."""
    key_parts = {
        "account_key": fold("accntnum"),
        "date_value": "date_value",
        "program": "program",
    }
    join_keys = alias_columns(number_hash=F.xxhash64(*key_parts.values()), **key_parts)
    account_totals = accounts.groupBy(*join_keys, *alias_columns(**labels)).agg(
        F.count("*").alias("account_rows"), *_sum_expressions(accounts, ACCOUNT_TERMS)
    )
    location_totals = locations.groupBy(*join_keys).agg(
        F.count("*").alias("location_rows"),
        *_sum_expressions(locations, LOCATION_TERMS),
    )
    linked = account_totals.join(location_totals, list(_ACCOUNT_JOIN_KEY), "left")
    # Each window partition has one row per label combination. It reuses the join's shuffle and sort.
    has_multiple_labels = F.count("*").over(Window.partitionBy(*_ACCOUNT_JOIN_KEY)) > 1
    # Attributes with no source column in the accounts are 0 and are not carried through the join.
    missing_attributes = [
        n
        for n, fields in ACCOUNT_TERMS.items()
        if set(fields).isdisjoint(accounts.columns)
    ]
    sums = {
        name: zero_total() if name in missing_attributes else total(name)
        for name in _AMOUNT_COLUMNS
    }
    return (
        _apply_weights(linked, fill_null("location_rows", 1), F.col("account_rows"))
        .withColumn("unit", F.when(has_multiple_labels, F.col("account_key")))
        .groupBy("date_value", "program", *labels, "unit")
        .agg(
            *alias_columns(pairs=F.sum("pairs"), numbers=F.count("account_key"), **sums)
        )
    )


def link_exposures(
    exposures: DataFrame, programs: Sequence[Program], labels: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``link_tables`` result for the given programs directly from the working table.

    An exposure with a unique ID joins only to itself, so nearly all rows are aggregated map-side.
    Only rows with duplicate IDs are grouped by account number.
    """
    site_totals = _sum_sites(exposures, programs, labels)
    is_duplicate = F.col("unit").isNotNull()
    account_window = Window.partitionBy("date_value", "program", "unit")

    def sum_across_labels(name: str) -> Column:
        return F.when(is_duplicate, F.sum(name).over(account_window))

    # Accounts with a duplicate number join to its locations across all labels, not only their own.
    linked = site_totals.withColumns(
        {
            name: sum_across_labels(name).otherwise(F.col(name)).cast(TOTAL_TYPE)
            for name in LOCATION_TERMS
        }
        | {"location_rows": sum_across_labels("account_rows").otherwise(1)}
        | {"numbers": F.when(is_duplicate, 1).otherwise(F.col("numbers"))}
    )
    location_weight = F.when(is_duplicate, F.col("account_rows")).otherwise(1)
    return _apply_weights(linked, F.col("location_rows"), location_weight)


def sum_linked(
    linked: DataFrame, labels: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate linked rows by period, program and their assigned ``exposure_group``.

    Rows duplicated upstream contribute their ``pairs`` each time, but their ``numbers`` only once.
    Each column in ``flags`` is true for a group if it is true for all of the group's rows.
    """
    group_keys = ["date_value", "program", "exposure_group"]
    unit_labels = F.when(F.col("unit").isNull(), F.struct(*labels))
    aggregations = [
        *totals(*_AMOUNT_COLUMNS),
        *[F.bool_and(flag).alias(flag) for flag in flags],
    ]
    return (
        linked.groupBy(*group_keys, "unit", unit_labels)
        .agg(
            *alias_columns(pairs=F.sum("pairs"), numbers=F.max("numbers")),
            *aggregations,
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                policy_count=F.sum("pairs"), location_count=F.sum("numbers")
            ),
            *aggregations,
        )
    )


def _sum_expressions(df: DataFrame, terms: Mapping[str, Sequence[str]]) -> list[Column]:
    return [
        total(amount).alias(name)
        for name, amount in attribute_amounts(df, terms).items()
    ]


def _sum_sites(
    exposures: DataFrame, programs: Sequence[Program], labels: Mapping[str, Column]
) -> DataFrame:
    """Sum the amounts of accounts and their own locations per label combination and unit."""
    sites = build_site_accounts_with_terms(exposures, programs)
    columns = {**labels, **attribute_amounts(sites, ACCOUNT_TERMS | LOCATION_TERMS)}
    account_key = F.col("account_key")
    return (
        sites.select(
            "date_value",
            "program",
            *alias_columns(account_key=fold("accntnum"), **columns),
        )
        .join(_find_duplicate_ids(exposures), ["account_key", "date_value"], "left")
        .groupBy(
            "date_value",
            "program",
            *labels,
            F.when(F.col("copies") > 1, account_key).alias("unit"),
        )
        .agg(
            *alias_columns(account_rows=F.count("*"), numbers=F.count(account_key)),
            *totals(*ACCOUNT_TERMS),
            # An account with a null join key matches no location, not even its own.
            *[
                total(F.when(account_key.isNotNull(), F.col(name))).alias(name)
                for name in LOCATION_TERMS
            ],
        )
    )


def _find_duplicate_ids(exposures: DataFrame) -> DataFrame:
    """Find IDs duplicated within a period, with their row count in ``copies``.

    The result is materialized so that Spark has accurate size statistics for it.
    """
    grouped = exposures.groupBy("date_value", fold("location_id").alias("account_key"))
    return materialize(
        grouped.agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def _apply_weights(
    linked: DataFrame, account_weight: Column, location_weight: Column
) -> DataFrame:
    """Multiply account and location amounts by their respective weights and add ``pairs``."""

    def apply_weight(name: str, weight: Column) -> Column:
        return F.when(weight == 1, F.col(name)).otherwise(
            (F.col(name) * weight).cast(TOTAL_TYPE)
        )

    return linked.withColumns(
        {"pairs": F.col("account_rows") * account_weight}
        | {name: apply_weight(name, account_weight) for name in ACCOUNT_TERMS}
        | {name: apply_weight(name, location_weight) for name in LOCATION_TERMS}
    )
