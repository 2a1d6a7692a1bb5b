"""Drill down from control total mismatches to the individual locations that cause them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import sum_ignoring_nulls, array_sum, sum_or_zero
from perilworks.functions.columns import case_when, alias_columns
from perilworks.functions.text import fold
from perilworks.operators.imports.fields import VALUE_FIELDS
from perilworks.operators.platform.databases import (
    ACCOUNT_KEY,
    explode_locations_by_portfolio,
)
from perilworks.operators.relational import union_all


def find_location_differences(
    import_rows: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
    programs: Sequence[str],
) -> DataFrame:
    """Find location numbers whose row count or value differs between the import and the EDM."""
    import_locations = import_rows.select(
        "program",
        *alias_columns(
            locnum=fold("locnum"), import_value=sum_ignoring_nulls(*VALUE_FIELDS)
        )
    )
    location_values = locations.select(
        *ACCOUNT_KEY,
        *alias_columns(locnum=fold("locnum"), edm_value=array_sum("coverages.valueamt"))
    )
    base_portfolios = F.array_intersect("portfolios.portname", F.lit(list(programs)))
    edm_locations = explode_locations_by_portfolio(
        accounts, location_values, base_portfolios
    ).select(F.col("portname").alias("program"), "locnum", "edm_value")
    aggregations = {
        "import_rows": F.count("import_value"),
        "edm_rows": F.count("edm_value"),
        "import_value": sum_or_zero("import_value"),
        "edm_value": sum_or_zero("edm_value"),
    }
    location_totals = (
        union_all([import_locations, edm_locations])
        .groupBy("program", "locnum")
        .agg(*alias_columns(**aggregations))
    )
    finding = case_when(
        [
            (F.col("edm_rows") == 0, "MISSING_IN_EDM"),
            (F.col("import_rows") == 0, "EXTRA_IN_EDM"),
            (F.col("import_rows") != F.col("edm_rows"), "ROW_COUNT"),
            (F.col("import_value") != F.col("edm_value"), "VALUE"),
        ]
    )
    findings = location_totals.select(
        "program", "locnum", finding.alias("finding"), *aggregations
    )
    return findings.filter(F.col("finding").isNotNull())
