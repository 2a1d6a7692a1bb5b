"""Control totals for the data loaded into the platform's exposure databases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import array_sum, sum_or_zero, totals
from perilworks.functions.columns import (
    length_of,
    alias_columns,
    fill_null,
    array_or_empty,
    named_struct,
)
from perilworks.functions.text import fold, contains_ignore_case
from perilworks.operators.platform.databases import (
    ACCOUNT_KEY,
    explode_locations_by_portfolio,
    db_name_matches,
)
from perilworks.operators.relational import create_literal_df, union_all
from perilworks.operators.totals.attributes import LOCATION_AMOUNTS

COMMERCIAL_PORTFOLIO = "USFL_Commercial"
CLIENT_FLOOD_PORTFOLIO = "USFL_Other_Clay"

# Perils whose site deductibles are included in the totals for non-flood databases.
SITE_DEDUCTIBLE_PERILS = ("eq", "hu", "to", "fr")

# 2^14 registers give distinct counts a standard error below one percent.
HLL_LG_CONFIG_K = 14

_POLICY_FIELDS = ("blanpreamt", "undcovamt", "blandedamt", "blanlimamt")
_FLOOD_FIELDS = ("coverage_limits", "condition_limits")
_POLICY_AMOUNTS = (
    "policy_premium",
    "attachment_point",
    "policy_deductible",
    "policy_limit",
    "policy_sublimit",
)


def compute_portfolio_totals(
    accounts: DataFrame, locations: DataFrame, flood: bool | None = None
) -> DataFrame:
    """Compute policy and location totals per database and portfolio.

    Records count once per portfolio membership. Policies and locations are aggregated separately
    to avoid join fan-out. Flood databases merge their client portfolios, count accounts rather
    than policies, and report sublimits. Setting ``flood`` selects only flood or only non-flood
    databases and lets the optimizer prune the unused rules from the query plan.
    """
    is_flood = db_name_matches(["USFL"])
    if flood is None:
        return compute_totals_by_flood_flag(accounts, locations, is_flood)
    db_filter = is_flood == flood
    return compute_totals_by_flood_flag(
        accounts.filter(db_filter), locations.filter(db_filter), F.lit(flood)
    )


def compute_totals_by_flood_flag(
    accounts: DataFrame, locations: DataFrame, is_flood: Column
) -> DataFrame:
    """Compute portfolio totals, applying the flood rules to databases where ``is_flood`` is true."""
    policy_totals = _compute_policy_totals(accounts, is_flood)
    combined = union_all(
        [policy_totals, _compute_location_totals(accounts, locations, is_flood)]
    )
    return combined.groupBy("db_name", "portname").agg(
        fill_null(F.sum("policy_count"), 0).alias("policy_count"),
        *[sum_or_zero(name).alias(name) for name in _POLICY_AMOUNTS],
        *[
            fill_null(F.sum(name), 0).alias(name)
            for name in ("location_count", "location_rows")
        ],
        *[sum_or_zero(name).alias(name) for name in LOCATION_AMOUNTS],
    )


def approximate_location_counts(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct locations per portfolio, per database and overall.

    HLL sketches are built once per portfolio, then merged for the database and overall levels.
    """
    location_keys = locations.select(
        *ACCOUNT_KEY, fold("locnum").alias("locnum")
    ).dropna()
    exploded = explode_locations_by_portfolio(
        accounts, location_keys, F.array_distinct("portfolios.portname")
    )
    portfolios = exploded.groupBy("db_name", "portname").agg(
        *alias_columns(
            rows=F.count("*"),
            first_rows=F.count_if(F.col("membership") == 0),
            # Hash the value first because the sketch ignores empty strings.
            sketch=F.hll_sketch_agg(F.xxhash64("locnum"), HLL_LG_CONFIG_K),
        )
    )
    null_string = F.lit(None).cast("string")
    levels = F.array(
        named_struct(
            level=F.lit("PORTFOLIO"),
            db_name="db_name",
            portname="portname",
            rows="rows",
        ),
        named_struct(
            level=F.lit("DATABASE"),
            db_name="db_name",
            portname=null_string,
            rows="first_rows",
        ),
        named_struct(
            level=F.lit("ALL"),
            db_name=null_string,
            portname=null_string,
            rows="first_rows",
        ),
    )
    overall_row = create_literal_df(
        accounts.sparkSession, [("ALL", 0)], "level string, rows bigint"
    )
    level_rows = union_all([portfolios.select(F.inline(levels), "sketch"), overall_row])
    return level_rows.groupBy("level", "db_name", "portname").agg(
        F.sum("rows").alias("location_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
            "approx_locations"
        ),
    )


def _reported_portfolio_names(is_flood: Column) -> Column:
    def normalize_name(name: Column) -> Column:
        return F.when(
            contains_ignore_case(name, "clay"), CLIENT_FLOOD_PORTFOLIO
        ).otherwise(name)

    stored_names = F.col("portfolios.portname")
    return F.when(is_flood, F.transform(stored_names, normalize_name)).otherwise(
        stored_names
    )


def _is_commercial(is_flood: Column) -> Column:
    return (F.col("portname") == COMMERCIAL_PORTFOLIO) & is_flood


def _explode_policies_by_portfolio(accounts: DataFrame, is_flood: Column) -> DataFrame:
    """Return one row per policy and membership. ``is_first`` flags one per account and portfolio."""
    # Exploding ``policies`` itself would read all its fields from disk.
    pruned_policies = F.arrays_zip(
        *[F.col(f"policies.{name}").alias(name) for name in _POLICY_FIELDS],
        *[
            array_or_empty(F.when(is_flood, F.col(f"policies.{n}"))).alias(n)
            for n in _FLOOD_FIELDS
        ],
    )
    policy = F.posexplode(pruned_policies).alias("policy_index", "policy")
    is_first_membership = (
        F.array_position("names", F.col("portname")) == F.col("membership") + 1
    )
    return (
        accounts.select(
            "db_name", _reported_portfolio_names(is_flood).alias("names"), policy
        )
        .select(
            "*", "policy.*", F.posexplode_outer("names").alias("membership", "portname")
        )
        .filter(F.col("membership").isNotNull())
        .withColumn("is_first", (F.col("policy_index") == 0) & is_first_membership)
    )


def _compute_policy_totals(accounts: DataFrame, is_flood: Column) -> DataFrame:
    # The platform repeats a commercial policy's blanket limit for each of its coverage limits.
    blanket_repeats = F.greatest(length_of("coverage_limits"), F.lit(1))
    commercial_limit = (
        array_sum("coverage_limits") + fill_null("blanlimamt", 0) * blanket_repeats
    )
    limit = F.when(_is_commercial(is_flood), commercial_limit).otherwise(
        F.col("blanlimamt")
    )
    amounts = alias_columns(
        policy_premium="blanpreamt",
        attachment_point="undcovamt",
        policy_deductible="blandedamt",
        policy_limit=limit,
        policy_sublimit=F.when(is_flood, array_sum("condition_limits")),
        is_counted=~is_flood | F.col("is_first"),
    )
    return (
        _explode_policies_by_portfolio(accounts, is_flood)
        .select("db_name", "portname", *amounts)
        .groupBy("db_name", "portname")
        .agg(F.count_if("is_counted").alias("policy_count"), *totals(*_POLICY_AMOUNTS))
    )


def _compute_location_totals(
    accounts: DataFrame, locations: DataFrame, is_flood: Column
) -> DataFrame:
    def sum_site_deductibles(*perils: str) -> Column:
        return array_sum(
            "details", lambda d: F.when(d["peril"].isin(*perils), d["sitededamt"])
        )

    site_deductible = F.when(is_flood, 0).otherwise(
        sum_site_deductibles(*SITE_DEDUCTIBLE_PERILS)
    )
    amounts = alias_columns(
        locnum=fold("locnum"),
        replacement_value=array_sum("coverages.valueamt"),
        location_limit=array_sum("coverages.limitamt"),
        deductible=array_sum("coverages.deductamt") + site_deductible,
        commercial_extra=F.when(is_flood, sum_site_deductibles("hu")),
    )
    amounts_df = locations.select(*ACCOUNT_KEY, *amounts)
    commercial_deductible = F.when(
        _is_commercial(is_flood), F.col("deductible") + F.col("commercial_extra")
    )
    return (
        explode_locations_by_portfolio(
            accounts, amounts_df, _reported_portfolio_names(is_flood)
        )
        .withColumn(
            "location_deductible", commercial_deductible.otherwise(F.col("deductible"))
        )
        .groupBy("db_name", "portname")
        .agg(
            *alias_columns(
                location_count=F.count_distinct("locnum"),
                location_rows=F.count("locnum"),
            ),
            *totals(*LOCATION_AMOUNTS),
        )
    )
