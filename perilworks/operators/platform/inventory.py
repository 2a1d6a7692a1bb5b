"""Query the platform inventory and check the preconditions for downstream steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    ColumnOrName,
    length_of,
    alias_columns,
    fill_null,
    array_or_empty,
    named_struct,
)
from perilworks.functions.json_values import json_fields
from perilworks.functions.text import fold
from perilworks.operators.platform.databases import (
    ACCOUNT_KEY,
    count_locations_per_account,
    db_name_matches,
    rows_per_account,
    rows_per_location,
)
from perilworks.operators.relational import join_lookup, union_all

ENTITY_KEY = ["kind", "db_name", "name"]

# Names of these entity kinds are scoped to a database; all other names are platform-wide.
DATABASE_SCOPED_KINDS = ("portfolio", "treaty", "analysis")


def get_objects_by_kind(
    platform_objects: DataFrame, kind: str, **details: str
) -> DataFrame:
    """Return the platform objects of the given ``kind``.

    Each keyword argument maps an output string column to a JSON key in the ``details`` column.
    """
    filtered_df = platform_objects.filter(F.col("kind") == kind)
    fields = [json_fields("details", **details)] if details else []
    return filtered_df.select("object_id", "db_name", "name", *fields)


def get_database_names(platform_objects: DataFrame) -> DataFrame:
    return (
        get_objects_by_kind(platform_objects, "edm")
        .select(F.col("name").alias("db_name"))
        .distinct()
    )


def get_portfolios(platform_objects: DataFrame) -> DataFrame:
    portfolios = get_objects_by_kind(platform_objects, "portfolio", id="portinfoid")
    portinfoid = F.col("id").try_cast("bigint")
    return portfolios.select(
        "db_name", *alias_columns(portname="name", portinfoid=portinfoid)
    )


def entity_key_struct(
    kind: str, name: ColumnOrName, db_name: ColumnOrName | None = None
) -> Column:
    """Build the ``ENTITY_KEY`` struct that identifies a platform entity."""
    database = db_name if kind in DATABASE_SCOPED_KINDS else F.lit(None).cast("string")
    return named_struct(kind=F.lit(kind), db_name=database, name=name)


def has_complete_key() -> Column:
    """Check that the ``ENTITY_KEY`` columns required for a row's kind are non-null."""
    has_database = F.col("db_name").isNotNull() | ~F.col("kind").isin(
        *DATABASE_SCOPED_KINDS
    )
    return F.col("name").isNotNull() & has_database


def get_result_entities(analyses: DataFrame) -> DataFrame:
    """Return one row per ``analysis_id`` and ``ENTITY_KEY`` that it can be looked up by.

    Groups and analyses share a namespace, so a group key matches any result with the same name.
    """
    entity_keys = F.array(
        entity_key_struct("analysis", "analysis_name", "edm_name"),
        entity_key_struct("group", "analysis_name"),
        entity_key_struct("rdm", "rdm_name"),
    )
    return analyses.select("analysis_id", F.inline(entity_keys)).filter(
        has_complete_key()
    )


def count_matches(
    entities: DataFrame, platform_objects: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Add ``matches``, the number of platform entities with each row's complete ``ENTITY_KEY``."""
    database = F.when(F.col("kind").isin(*DATABASE_SCOPED_KINDS), F.col("db_name"))
    object_keys = platform_objects.select("kind", database.alias("db_name"), "name")
    existing_keys = union_all(
        [object_keys.filter(has_complete_key()), get_result_entities(analyses)]
    )
    counts = existing_keys.groupBy(*ENTITY_KEY).agg(F.count("*").alias("matches"))
    return join_lookup(entities, counts, ENTITY_KEY).fillna({"matches": 0})


def summarize_portfolio_contents(
    platform_objects: DataFrame, accounts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count accounts and locations per portfolio, and flag import, split and geocode readiness."""
    portfolio_counts = (
        accounts.select(
            *ACCOUNT_KEY, F.array_distinct("portfolios.portname").alias("portnames")
        )
        .join(count_locations_per_account(locations), ACCOUNT_KEY, "left")
        .select("db_name", "location_count", F.explode("portnames").alias("portname"))
        .groupBy("db_name", "portname")
        .agg(
            *alias_columns(
                account_count=F.count("*"), location_count=F.sum("location_count")
            )
        )
    )
    portfolios = (
        get_portfolios(platform_objects).select("db_name", "portname").distinct()
    )
    summary_df = portfolios.join(
        portfolio_counts, ["db_name", "portname"], "left"
    ).fillna(0)
    return summary_df.withColumns(
        {
            "can_import": F.col("account_count") == 0,
            "can_split": F.col("account_count") > 0,
            "can_geocode": F.col("location_count") > 0,
        }
    )


def summarize_cedants(platform_objects: DataFrame, accounts: DataFrame) -> DataFrame:
    """List each database's cedants, with an error code unless there is exactly one."""
    per_cedant = accounts.groupBy("db_name", fold("cedantid").alias("cedant")).count()
    per_database = per_cedant.groupBy("db_name").agg(
        F.sort_array(F.collect_list("cedant")).alias("found"),
        F.sum(F.when(F.col("cedant").isNull(), F.col("count"))).alias("without"),
    )
    cedant_count = length_of("found")
    summary_columns = alias_columns(
        cedants=array_or_empty("found"),
        code=F.when(cedant_count == 0, "ENT-CEDANT-001").when(
            cedant_count > 1, "ENT-CEDANT-002"
        ),
        accounts_without_cedant=fill_null("without", 0),
    )
    databases = get_database_names(platform_objects)
    return databases.join(per_database, "db_name", "left").select(
        "db_name", *summary_columns
    )


def count_table_rows(
    platform_objects: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
    include: Sequence[str],
    exclude: Sequence[str],
) -> DataFrame:
    """Count rows per table in each matching database.

    A database matches if its name contains all ``include`` and no ``exclude`` substrings.
    """
    sources = [
        (get_objects_by_kind(platform_objects, "portfolio"), {"portinfo": F.lit(1)}),
        (accounts, rows_per_account()),
        (
            locations,
            rows_per_location() | {"address": F.col("address").isNotNull().cast("int")},
        ),
    ]
    tables = [table for _, counts in sources for table in counts]
    db_filter = db_name_matches(include, exclude)
    totals = (
        union_all(
            df.select("db_name", *alias_columns(**counts)) for df, counts in sources
        )
        .filter(db_filter)
        .groupBy("db_name")
        .agg(*[F.sum(table).alias(table) for table in tables])
    )
    row_counts = (
        get_database_names(platform_objects)
        .filter(db_filter)
        .join(totals, "db_name", "left")
    )
    return row_counts.fillna(0).unpivot("db_name", tables, "table_name", "row_count")
