"""Data quality audits that run on the working table before extraction."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import sum_ignoring_nulls, total
from perilworks.functions.columns import (
    typed_literal,
    case_when,
    alias_columns,
    fill_null,
    array_or_empty,
    named_struct,
    translate,
)
from perilworks.functions.text import fold
from perilworks.operators.imports.programs import is_commercial_flood, is_excess_flood
from perilworks.operators.quality import Rule
from perilworks.operators.relational import (
    join_lookup,
    explode_by_conditions,
    union_all,
)
from perilworks.sources.schemas import MODELED_PERILS, VALUE_COLUMNS
from perilworks.sources.scratch import materialize

EXPOSURE_KEY = ("date_value", "location_id")

EXPOSURE_RULES = (
    Rule("ID_NULL", "not_null", ["location_id"]),
    Rule("ID_REPEATED", "unique", EXPOSURE_KEY),
    Rule("VALUE_NULL", "not_null", VALUE_COLUMNS),
    Rule("VALUE_NEGATIVE", "range", VALUE_COLUMNS, low=0),
    Rule("ZIP_FORMAT", "pattern", ["zipcode"], pattern="[0-9]{5}"),
    Rule(
        "FLAG_FORMAT",
        "one_of",
        [f"{p}_modeled" for p in MODELED_PERILS],
        values=["Y", "N"],
    ),
    Rule("LATITUDE_RANGE", "range", ["latitude"], low=-90, high=90),
    Rule("DATE_ORDER", "increasing", ["effective_date", "expiration_date"]),
    Rule("NAME_LENGTH", "length", ["product_group_roe"], high=40),
    Rule("NAME_LENGTH", "length", ["legal_entity"], high=20),
    Rule("PRODUCT_UNKNOWN", "known", ["product_group_roe"], lookup="product_groups"),
)


def list_periods(exposures: DataFrame) -> list[str]:
    """Return the distinct periods in ascending order. There is at most one per calendar month."""
    return sorted(
        row.date_value for row in exposures.select("date_value").distinct().collect()
    )


def detect_period_changes(exposures: DataFrame) -> DataFrame:
    """Find locations that were added, dropped, duplicated or changed since the previous period.

    Rows are first compared by a hash of their normalized values. Full rows are read only where
    the hashes differ, to identify the changed fields.
    """
    dtypes = dict(exposures.dtypes)
    compare_columns = {
        name: fold(name) if dtypes[name] == "string" else F.col(name)
        for name in sorted(set(dtypes) - set(EXPOSURE_KEY))
    }
    df = _assign_comparison_periods(exposures)
    findings = materialize(_detect_changes_by_hash(df, list(compare_columns.values())))
    changed = findings.filter(F.col("finding") == "CHANGED")
    fields = _find_changed_fields(
        df.join(changed, list(EXPOSURE_KEY), "left_semi"), compare_columns
    )
    return findings.join(fields, list(EXPOSURE_KEY), "left").select(
        *EXPOSURE_KEY,
        "finding",
        array_or_empty("fields").alias("fields"),
        "value_change",
    )


def find_lookup_gaps(
    exposures: DataFrame, product_groups: DataFrame, flood_lookups: DataFrame
) -> DataFrame:
    """Find lookup keys with zero or multiple matches, with the affected row count and value."""
    in_association = is_commercial_flood() | is_excess_flood()
    conditions = {
        "product": F.lit(True),
        "association": in_association,
        "elevation": in_association,
    }
    lookup = F.col("lookup_name")
    flood_key = F.when(lookup == "association", F.col("association_name")).otherwise(
        F.col("location_id")
    )
    key = F.when(lookup == "product", F.col("product_group_roe")).otherwise(flood_key)
    referenced_keys = (
        explode_by_conditions(exposures, "lookup_name", conditions)
        .groupBy("date_value", "lookup_name", fold(key).alias("lookup_key"))
        .agg(
            *alias_columns(
                exposure_rows=F.count("*"),
                replacement_value=total(sum_ignoring_nulls(*VALUE_COLUMNS)),
            )
        )
        .withColumn("valid_in", F.when(lookup != "product", F.col("date_value")))
    )
    entries = union_all(
        [
            flood_lookups.withColumnRenamed("lookup", "lookup_name").select(
                "lookup_name",
                *alias_columns(lookup_key=fold(flood_key), valid_in="date_value"),
            ),
            product_groups.select(
                *alias_columns(
                    lookup_name=F.lit("product"), lookup_key=fold("product_group_roe")
                )
            ),
        ]
    )
    join_keys = ["lookup_name", "lookup_key", "valid_in"]
    match_counts = (
        entries.dropna(subset="lookup_key")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("matches"))
    )
    gaps = join_lookup(referenced_keys, match_counts, join_keys).withColumn(
        "matches", fill_null("matches", 0)
    )
    return gaps.filter(F.col("matches") != 1).select(
        "date_value",
        "lookup_name",
        "lookup_key",
        "matches",
        "exposure_rows",
        "replacement_value",
    )


def _assign_comparison_periods(exposures: DataFrame) -> DataFrame:
    """Emit each row once per period comparison it belongs to, keyed by the later period."""
    periods = list_periods(exposures)
    roles: dict[str, list[dict]] = {period: [] for period in periods}
    for previous, current in pairwise(periods):
        roles[previous].append({"period": current, "is_now": False})
        roles[current].append({"period": current, "is_now": True})
    role = F.inline(
        translate("date_value", roles, "array<struct<period string, is_now boolean>>")
    )
    df = exposures.filter(F.col("location_id").isNotNull()).select("*", role)
    return df.withColumns(
        {"location_id": fold("location_id"), "date_value": F.col("period")}
    )


def _detect_changes_by_hash(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    digest = F.xxhash64(*columns, *map(F.isnull, columns))
    is_current = F.col("is_now")
    value = sum_ignoring_nulls(*VALUE_COLUMNS)
    current_count = F.count_if(is_current)
    previous_count = F.count_if(~is_current)
    finding = case_when(
        [
            (previous_count == 0, "ADDED"),
            (current_count == 0, "DROPPED"),
            (F.greatest(previous_count, current_count) > 1, "REPEATED"),
            (F.min("digest") != F.max("digest"), "CHANGED"),
        ]
    )
    signed_value = F.when(is_current, value).otherwise(-value)
    hashed = df.select(
        *EXPOSURE_KEY, "is_now", *alias_columns(digest=digest, value=signed_value)
    )
    classified = hashed.groupBy(*EXPOSURE_KEY).agg(
        *alias_columns(finding=finding, value_change=total("value"))
    )
    return classified.dropna(subset="finding")


def _find_changed_fields(pairs: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return the ``fields`` that differ between the two rows for each key."""
    grouped = pairs.groupBy(*EXPOSURE_KEY).agg(
        F.collect_list(named_struct(**columns)).alias("rows")
    )
    first, second = F.col("rows")[0], F.col("rows")[1]
    differs = F.array(*[~first[name].eqNullSafe(second[name]) for name in columns])
    names = typed_literal(list(columns), "array<string>")
    fields = F.array_compact(
        F.zip_with(names, differs, lambda name, changed: F.when(changed, name))
    )
    return grouped.select(*EXPOSURE_KEY, fields.alias("fields"))
