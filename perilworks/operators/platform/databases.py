"""Filter exposure databases by name and assign their locations to portfolios.

All databases share two tables with a ``db_name`` column. A single filter and aggregation handle
any number of databases, and partition pruning applies to tables partitioned by that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import all_of, length_of
from perilworks.functions.text import contains_ignore_case

# Sorting is fastest with a high-cardinality leading key, and database names share a common prefix.
ACCOUNT_KEY = ["accgrpid", "db_name"]


def db_name_matches(include: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Check that ``db_name`` contains all ``include`` and no ``exclude`` substrings, ignoring case."""
    return all_of(
        [contains_ignore_case("db_name", substring) for substring in include]
        + [~contains_ignore_case("db_name", substring) for substring in exclude]
    )


def in_cycle(period: str, cycle_type: str) -> Column:
    """Return a predicate matching the databases included in a cycle's control totals."""
    return db_name_matches(["EDM", period, cycle_type])


def explode_locations_by_portfolio(
    accounts: DataFrame, locations: DataFrame, portnames: Column
) -> DataFrame:
    """Return one row per location and element of ``portnames``, an array computed on its account.

    Adds ``portname`` and its array index, ``membership``. The array is exploded after the join, so
    each location is shuffled only once. Neither side is aggregated, which lets adaptive query
    execution split skewed partitions caused by accounts with many locations.
    """
    account_portfolios = accounts.select(*ACCOUNT_KEY, portnames.alias("portnames"))
    # A non-outer explode would add a filter that evaluates ``portnames`` two more times.
    membership = F.posexplode_outer("portnames").alias("membership", "portname")
    exploded_df = locations.join(account_portfolios, ACCOUNT_KEY).select(
        *locations.columns, membership
    )
    return exploded_df.filter(F.col("membership").isNotNull())


def rows_per_account() -> dict[str, Column]:
    """Return the number of rows an account contributes to each native platform table."""
    return {
        "accgrp": F.lit(1),
        "portacct": length_of("portfolios.portacctid"),
        "policy": length_of("policies.policyid"),
    }


def rows_per_location() -> dict[str, Column]:
    """Return the number of rows a location contributes to each native platform table."""
    return {"property": F.lit(1), "loccvg": length_of("coverages.coverage")}


def count_locations_per_account(locations: DataFrame) -> DataFrame:
    """Count locations per account. Accounts with no locations are omitted."""
    return locations.groupBy(*ACCOUNT_KEY).agg(F.count("*").alias("location_count"))
