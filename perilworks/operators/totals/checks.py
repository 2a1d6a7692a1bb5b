"""The four pipeline stage checks, run on precomputed totals and a single configuration workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.functions.text import fold
from perilworks.operators.totals.geocoding import check_thresholds
from perilworks.operators.totals.reconcile import reconcile
from perilworks.operators.workbooks import sheets

# Maps each attribute that can be reconciled after geocoding to its geocoding summary column.
GEOCODED_ATTRIBUTES = {
    "location_count": "risk_count",
    "replacement_value": "trv",
    "location_limit": "tiv",
}


def compare_extraction(
    working_totals: DataFrame, import_totals: DataFrame
) -> DataFrame:
    return reconcile(working_totals, import_totals, ["date_value", "exposure_group"])


def compare_import(
    import_totals: DataFrame, loaded_totals: DataFrame, workbook: DataFrame
) -> DataFrame:
    """Reconcile import and loaded totals by portfolio. Unmapped exposure groups use their own name."""
    mapped_totals = import_totals.join(
        sheets.read_portname_mapping(workbook), "exposure_group", "left"
    )
    source_totals = mapped_totals.withColumn(
        "portname", fold(F.coalesce("portname", "exposure_group"))
    )
    return reconcile(
        source_totals,
        loaded_totals.withColumn("portname", fold("portname")),
        ["portname"],
    )


def compare_geocoding(
    summary: DataFrame, loaded_totals: DataFrame, workbook: DataFrame
) -> DataFrame:
    """Reconcile geocoded and loaded totals for the base portfolios.

    Return no rows if the summary is empty because geocoding has not run yet.
    """
    geocoded_totals = summary.select("portname", *alias_columns(**GEOCODED_ATTRIBUTES))
    return (
        reconcile(
            geocoded_totals, loaded_totals, ["portname"], list(GEOCODED_ATTRIBUTES)
        )
        .join(sheets.read_base_portfolios(workbook), "portname", "left_semi")
        .filter(F.lit(not summary.isEmpty()))
    )


def compare_thresholds(summary: DataFrame, workbook: DataFrame) -> DataFrame:
    thresholds = sheets.read_geocode_thresholds(workbook)
    return check_thresholds(
        summary, thresholds, sheets.read_import_file_mapping(workbook)
    )
