"""Audits of the working table, to be run before extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perilworks.operators import audit, expectations
from perilworks.operators.quality import Rule, check_table
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, read_table, read_tables


def exposure_period_diff(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compare each period with the previous one by location, across all columns.

    This explains changes in the totals between two cycles. A location is ADDED, DROPPED, REPEATED
    (multiple rows in either period) or CHANGED, with the changed ``fields`` and the change in its
    replacement value. Unchanged locations and rows without an id are excluded.
    """
    return audit.detect_period_changes(read_table(spark, data_dir, "exposures"))


def exposure_quality_checks(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    rules: Sequence[Rule] = audit.EXPOSURE_RULES,
) -> DataFrame:
    """Run data quality rules on the working table and write violations to 'exposure_findings'.

    Returns one row per period, location and violated rule, with the number of failing rows.
    ``rules`` replaces the default rule set.
    """
    exposures, product_groups = read_tables(
        spark, data_dir, "exposures", "product_groups"
    )
    findings = check_table(
        exposures, rules, audit.EXPOSURE_KEY, {"product_groups": product_groups}
    )
    return (store or Store(spark)).replace("exposure_findings", findings)


def exposure_lookup_gaps(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report how much insured value the product and flood lookups silently drop or duplicate.

    Extraction and totals join these lookups, so a missing join key drops rows and a duplicate key
    fans them out. Returns one row per period, lookup and key that does not match exactly once.
    """
    tables = read_tables(
        spark, data_dir, "exposures", "product_groups", "flood_lookups"
    )
    return audit.find_lookup_gaps(*tables)


def replacement_value_model(
    spark: SparkSession, data_dir: Input, *, suspect_ratio: float = 10.0
) -> DataFrame:
    """Flag outlier building values in the latest period, using predictions from earlier periods.

    Format checks miss errors such as a value entered in cents. Each building with a value and a
    floor area gets a prediction from its size, location and construction, and is flagged if its
    value is above or below that prediction by a factor of more than ``suspect_ratio``.
    """
    return expectations.predict_building_values(
        read_table(spark, data_dir, "exposures"), suspect_ratio
    )
