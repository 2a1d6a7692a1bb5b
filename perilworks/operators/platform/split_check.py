"""Post-split verification of a workbook's planned portfolios and their contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, alias_columns, fill_null
from perilworks.operators.platform import inventory
from perilworks.operators.platform.split import PORTFOLIO_KEY
from perilworks.operators.relational import with_match_flag, union_all
from perilworks.operators.totals.loaded import compute_totals_by_flood_flag
from perilworks.operators.workbooks.schema import PORTFOLIOS
from perilworks.operators.workbooks.sheets import read_sheet

_SIZE_COLUMNS = ("account_count", "location_count")
_TOTAL_COLUMNS = (
    "policy_count",
    "policy_premium",
    "replacement_value",
    "location_limit",
)


def get_portfolio_statuses(
    workbook: DataFrame,
    cycle_portfolios: DataFrame,
    existing: DataFrame,
    created: DataFrame,
) -> DataFrame:
    """Return the ``planned`` flag and status of each portfolio in the cycle or the workbook."""
    planned = read_sheet(workbook, PORTFOLIOS, db_name="Database", portname="Portfolio")
    portfolios = (
        union_all([planned, cycle_portfolios]).select(PORTFOLIO_KEY).dropna().distinct()
    )
    for flag_col, df in {
        "planned": planned,
        "exists": existing,
        "created": created,
    }.items():
        portfolios = with_match_flag(portfolios, df, PORTFOLIO_KEY, flag_col)
    status = case_when(
        [(F.col("created"), "CREATED"), (F.col("exists"), "EXISTED")], "MISSING"
    )
    return portfolios.select(
        *PORTFOLIO_KEY, *alias_columns(planned="planned", status=status)
    )


def with_portfolio_metrics(
    portfolios: DataFrame,
    platform_objects: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Add each portfolio's counts and totals, treating flood and non-flood databases alike."""
    tables = [
        df.join(portfolios, "db_name", "left_semi") for df in (accounts, locations)
    ]
    sizes = inventory.summarize_portfolio_contents(platform_objects, *tables).select(
        *PORTFOLIO_KEY, *_SIZE_COLUMNS
    )
    totals = compute_totals_by_flood_flag(*tables, is_flood=F.lit(False)).select(
        *PORTFOLIO_KEY, *_TOTAL_COLUMNS
    )
    enriched = portfolios.join(
        sizes.join(totals, PORTFOLIO_KEY, "left"), PORTFOLIO_KEY, "left"
    )
    return enriched.withColumns(
        {name: fill_null(name, 0) for name in (*_SIZE_COLUMNS, *_TOTAL_COLUMNS)}
    )
