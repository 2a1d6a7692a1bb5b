"""Parsing and resolution of the production and test analysis pairs to compare.

A pair may be listed multiple times, so comparisons run once per distinct pair of analyses and
``per_listing`` joins the results back to the pair list rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import is_true, alias_columns
from perilworks.functions.text import non_empty, parse_integer, strip_whitespace
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.sheets import WORKBOOK_ID, read_sheet

LISTING_KEY = [WORKBOOK_ID, "pair_row"]
PAIR_KEY = ["prod_analysis", "test_analysis"]

# Gross, ground-up and reinsurance losses.
PERSPECTIVES = ("GR", "GU", "RL")

PAIR_HEADERS = {
    "prod_id": "production_app_analysis_id",
    "test_id": "test_app_analysis_id",
    "test_name": "test_analysis_name",
}


def parse_pair_lists(sheet_rows: DataFrame) -> DataFrame:
    """Parse every pair list row, flagging it as ``accepted`` if both ids are integers."""
    prod_id = parse_integer("prod_id")
    test_id = parse_integer("test_id")
    fields = alias_columns(
        pair_row="row_num",
        prod_id=prod_id,
        test_id=test_id,
        test_name=non_empty(strip_whitespace("test_name")),
        accepted=prod_id.isNotNull() & test_id.isNotNull(),
    )
    return read_sheet(sheet_rows, schema.PAIRS, **PAIR_HEADERS).select(
        WORKBOOK_ID, *fields
    )


def resolve_pairs(listings: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return the accepted rows with their internal ids (``PAIR_KEY``), null if no analysis matches.

    ``has_periods`` indicates whether the production engine generates period loss tables.
    """
    app_id = F.col("app_analysis_id").try_cast("bigint")
    has_periods = F.col("settings.engine_type") == "HD"
    prod_cols = alias_columns(
        prod_id=app_id, prod_analysis="analysis_id", has_periods=has_periods
    )
    test_cols = alias_columns(test_id=app_id, test_analysis="analysis_id")
    return (
        listings.filter(F.col("accepted"))
        .join(analyses.select(*prod_cols), "prod_id", "left")
        .join(analyses.select(*test_cols), "test_id", "left")
        .withColumn("has_periods", is_true("has_periods"))
        .drop("accepted")
    )


def get_distinct_pairs(resolved_pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs for which both analyses exist."""
    return resolved_pairs.select(*PAIR_KEY, "has_periods").dropna().distinct()


def per_listing(
    results: DataFrame, resolved_pairs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join results to the pair list rows on ``PAIR_KEY``, keying the output by ``LISTING_KEY``."""
    result_cols = [name for name in results.columns if name not in PAIR_KEY]
    listings = resolved_pairs.select(*PAIR_KEY, *LISTING_KEY, *extra_cols)
    return results.join(listings, PAIR_KEY).select(
        *LISTING_KEY, *extra_cols, *result_cols
    )
