"""Summarize the geocoding resolution of imported risks and validate it against thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import array_sum, percent, totals
from perilworks.functions.columns import length_of, alias_columns, fill_null, translate
from perilworks.functions.text import fold
from perilworks.operators.imports.programs import PROGRAM_NAMES
from perilworks.operators.platform.databases import (
    ACCOUNT_KEY,
    explode_locations_by_portfolio,
)

# The platform's geocoding resolution codes, from finest to coarsest.
RESOLUTIONS = {
    1: "Coordinate",
    2: "Street address",
    3: "High Resolution Postcode / Street Block",
    4: "Street Name",
    5: "Postcode",
    6: "City District/ Admin4",
    7: "City/Town",
    8: "District / Municipality/Admin3",
    9: "County/Admin2",
    10: "State/Province/Admin1",
}
UNRESOLVED = "Null"

GEOCODED_PORTFOLIOS = (*PROGRAM_NAMES, "USST")


def summarize_geocoding(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count distinct risks and sum insured limits (tiv) and values (trv).

    Return one row per database, base portfolio and geocoding resolution.
    """
    amounts = {
        name: F.when(F.array_max(field).isNotNull(), array_sum(field))
        for name, field in (
            ("tiv", "coverages.limitamt"),
            ("trv", "coverages.valueamt"),
        )
    }
    risks = locations.filter(
        F.col("address").isNotNull() & (length_of("coverages.valueamt") > 0)
    )
    risks = risks.select(
        *ACCOUNT_KEY,
        "address.georesolutioncode",
        *alias_columns(locnum=fold("locnum"), **amounts),
    )
    portfolio_risks = explode_locations_by_portfolio(
        accounts, risks, F.col("portfolios.portname")
    )
    description = fill_null(translate("georesolutioncode", RESOLUTIONS), UNRESOLVED)
    return (
        portfolio_risks.filter(
            F.upper("portname").isin([name.upper() for name in GEOCODED_PORTFOLIOS])
        )
        .groupBy("db_name", "portname", "georesolutioncode")
        .agg(
            *alias_columns(
                description=description, risk_count=F.count_distinct("locnum")
            ),
            *totals("tiv", "trv"),
        )
    )


def check_thresholds(
    summary: DataFrame, thresholds: DataFrame, import_file_mapping: DataFrame
) -> DataFrame:
    """Check each portfolio's percentage of risks per geocode level against its file's thresholds.

    ``thresholds`` has ``row_num``, ``import_file``, ``geocode_level``, ``expected_pct`` and
    ``margin_pct``. ``import_file_mapping`` maps ``portname`` to ``import_file``; unmapped
    portfolios use their own name. Portfolios without risks or thresholds are skipped.
    """
    level_counts = summary.groupBy("portname", "description").agg(
        F.sum("risk_count").alias("risks")
    )
    portfolios = level_counts.groupBy("portname").agg(
        F.sum("risks").alias("all_risks"),
        F.map_from_entries(F.collect_list(F.struct("description", "risks"))).alias(
            "by_level"
        ),
    )
    portfolio_thresholds = (
        portfolios.filter(F.col("all_risks") > 0)
        .join(import_file_mapping, "portname", "left")
        .withColumn("import_file", F.coalesce("import_file", "portname"))
        .join(thresholds, "import_file")
    )
    risk_count = fill_null(F.try_element_at("by_level", "geocode_level"), 0)
    actual_pct = percent(risk_count, "all_risks")
    min_pct = F.greatest(F.col("expected_pct") - F.col("margin_pct"), F.lit(0.0))
    max_pct = F.least(F.col("expected_pct") + F.col("margin_pct"), F.lit(100.0))
    result_columns = alias_columns(
        min_pct=min_pct,
        max_pct=max_pct,
        actual_pct=F.bround(actual_pct, 3),
        risk_count=risk_count,
        status=F.when(actual_pct.between(min_pct, max_pct), "PASS").otherwise("FAIL"),
    )
    return portfolio_thresholds.select(
        "portname", "row_num", "import_file", "geocode_level", *result_columns
    )
