"""Split base portfolios into sub-portfolios and assign new portfolio and membership IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import length_of, alias_columns, fill_null
from perilworks.functions.text import contains_ignore_case
from perilworks.operators.imports.programs import PROGRAM_NAMES
from perilworks.operators.platform.databases import (
    ACCOUNT_KEY,
    count_locations_per_account,
    db_name_matches,
)
from perilworks.operators.platform.split_rules import (
    CLIENT_RULES,
    matched_rules_by_base,
    rules_for_base,
    sub_portfolio_name,
    with_rule_results,
)
from perilworks.operators.relational import join_lookup, with_row_number, union_all

PORTFOLIO_KEY = ["db_name", "portname"]
_MEMBERSHIP_COLUMNS = [*PORTFOLIO_KEY, "accgrpid", "portinfoid", "portacctid"]
_COUNT_TYPE = "decimal(38,0)"


def is_split(period: str, cycle_type: str) -> Column:
    """Return a predicate matching the databases that are split in the given cycle."""
    return db_name_matches([f"{period}_{cycle_type}"])


def assign_sub_portfolios(accounts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per account and matching sub-portfolio, with the account's ``extra_columns``."""
    return (
        with_rule_results(accounts)
        .select(*ACCOUNT_KEY, *extra_columns, F.inline(matched_rules_by_base()))
        .withColumn("rule", F.explode("rules"))
        .withColumn("portname", sub_portfolio_name("base", "rule"))
        .drop("rules", "rule")
    )


def apply_split(accounts: DataFrame, condition: Column) -> DataFrame:
    """Append matching sub-portfolios to each account's ``portfolios`` where ``condition`` is true.

    Sub-portfolios that an account already belongs to are not added again.
    """

    def get_portnames(base_match: Column) -> Column:
        return F.transform(
            base_match["rules"], lambda r: sub_portfolio_name(base_match["base"], r)
        )

    existing = F.col("portfolios.portname")
    matched = F.flatten(F.transform(matched_rules_by_base(), get_portnames))
    portnames = F.when(
        condition, F.concat(existing, F.array_except(matched, existing))
    ).otherwise(existing)
    memberships = F.arrays_zip(portnames.alias("portname"))
    return (
        with_rule_results(accounts)
        .withColumn("portfolios", memberships)
        .select(accounts.columns)
    )


def plan_sub_portfolios(portfolios: DataFrame) -> DataFrame:
    """List the sub-portfolios of each base portfolio in ``portfolios``, including empty ones.

    A base portfolio with no rules yields one row with its own name and a null ``rule``.
    """
    return (
        portfolios.filter(F.col("portname").isin(*PROGRAM_NAMES))
        .select("db_name", F.col("portname").alias("base"))
        .distinct()
        .select(
            "*",
            F.posexplode_outer(rules_for_base("base")["name"]).alias(
                "rule_order", "rule"
            ),
        )
        .withColumn("portname", sub_portfolio_name("base", "rule"))
    )


def summarize_split(accounts: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Count the accounts in each sub-portfolio and those in its base that match no rule."""
    # Pre-aggregate accounts by their combination of matched rules, which has low cardinality.
    combination_counts = (
        with_rule_results(accounts)
        .select("db_name", F.inline(matched_rules_by_base(PROGRAM_NAMES)))
        .groupBy("db_name", "base", "rules")
        .count()
    )

    def count_accounts_where(condition: Column) -> Column:
        return fill_null(F.sum(F.when(condition, F.col("count"))), 0)

    summary_columns = alias_columns(
        status=F.when(F.col("rule").isNull(), "SKIPPED").otherwise("CREATED"),
        account_count=count_accounts_where(F.array_contains("rules", F.col("rule"))),
        base_accounts=fill_null(F.sum("count"), 0),
        unassigned_accounts=count_accounts_where(F.array_size("rules") == 0),
    )
    joined_df = plan_sub_portfolios(portfolios).join(
        combination_counts, ["db_name", "base"], "left"
    )
    return (
        joined_df.groupBy(*PORTFOLIO_KEY, "base", "rule")
        .agg(*summary_columns)
        .drop("rule")
    )


def build_new_portfolios(
    planned_portfolios: DataFrame, portfolios: DataFrame, max_ids: DataFrame
) -> DataFrame:
    """Return planned sub-portfolios that do not exist yet, assigning each database's next IDs."""
    missing_portfolios = planned_portfolios.join(portfolios, PORTFOLIO_KEY, "left_anti")
    # Window partitions stay small: each database has at most one row per base portfolio and rule.
    position = F.row_number().over(
        Window.partitionBy("db_name").orderBy("base", "rule_order")
    )
    new_id = (F.col("portinfoid") + position).alias("portinfoid")
    return missing_portfolios.join(max_ids, "db_name").select(*PORTFOLIO_KEY, new_id)


def build_new_memberships(
    accounts: DataFrame,
    target_portfolios: DataFrame,
    memberships: DataFrame,
    max_ids: DataFrame,
) -> DataFrame:
    """Build the memberships missing from ``target_portfolios``, assigning consecutive IDs."""
    first_membership = F.array_min("portfolios.portacctid").alias("first_membership")
    existing_memberships = memberships.join(
        target_portfolios, PORTFOLIO_KEY, "left_semi"
    )
    missing_memberships = (
        assign_sub_portfolios(accounts, first_membership)
        .join(target_portfolios, PORTFOLIO_KEY)
        .join(existing_memberships, ["accgrpid", *PORTFOLIO_KEY], "left_anti")
    )
    sort_columns = ["portinfoid", "first_membership", "accgrpid"]
    numbered_df = with_row_number(
        missing_memberships, "position", sort_columns, within=["db_name"]
    )
    return (
        join_lookup(numbered_df, max_ids.drop("portinfoid"), ["db_name"], "inner")
        .withColumn("portacctid", F.col("portacctid") + F.col("position"))
        .select(_MEMBERSHIP_COLUMNS)
    )


def flatten_memberships(accounts: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Flatten each account's ``portfolios`` array into one row per membership."""
    portfolio_ids = portfolios.groupBy(*PORTFOLIO_KEY).agg(
        F.min("portinfoid").alias("portinfoid")
    )
    memberships = accounts.select(*ACCOUNT_KEY, F.inline("portfolios"))
    return join_lookup(memberships, portfolio_ids, PORTFOLIO_KEY).select(
        _MEMBERSHIP_COLUMNS
    )


def get_max_ids(*tables: DataFrame) -> DataFrame:
    """Return each database's maximum ``portinfoid`` and ``portacctid`` (0 if none) to seed new IDs."""
    aggregations = [
        fill_null(F.max(name), 0).alias(name) for name in ("portinfoid", "portacctid")
    ]
    return union_all(tables).groupBy("db_name").agg(*aggregations)


def count_legacy_fanout(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the membership rows that a rule-by-rule split using plain joins would insert.

    Such a split inserts one row per existing membership, location and matching policy, and each
    rule reads the rows inserted by earlier rules. Every rule therefore multiplies an account's
    memberships by a known factor, so the rows can be counted without materializing them. The count
    grows as a power of the account's location count; ``inserted_rows`` is null if it overflows
    38 digits.
    """
    policy_counts_by_rule = F.map_from_arrays(
        F.lit(list(CLIENT_RULES)),
        F.array(*map(_count_client_policies, CLIENT_RULES.values())),
    )
    factors = alias_columns(
        memberships=F.size("portfolios").cast(_COUNT_TYPE),
        by_rule=policy_counts_by_rule,
    )
    rule_matches = (
        with_rule_results(accounts)
        .select(*ACCOUNT_KEY, *factors, F.inline(matched_rules_by_base()))
        .join(count_locations_per_account(locations), ACCOUNT_KEY, "left")
    )

    def rows_per_membership(rule: Column) -> Column:
        return fill_null("location_count", 0) * fill_null(
            F.try_element_at("by_rule", rule), 1
        )

    prior_membership_count = F.aggregate(
        F.slice("rules", 1, F.col("position")),
        "memberships",
        lambda acc, rule: F.try_multiply(acc, 1 + rows_per_membership(rule)),
    )
    insert_counts = rule_matches.select(
        "*", F.posexplode("rules").alias("position", "rule")
    ).select(
        "db_name",
        sub_portfolio_name("base", "rule").alias("portname"),
        F.try_multiply(
            prior_membership_count, rows_per_membership(F.col("rule"))
        ).alias("inserted"),
    )
    is_overflow = F.isnull("inserted")
    return insert_counts.groupBy(*PORTFOLIO_KEY).agg(
        *alias_columns(
            account_count=F.count("*"),
            inserted_rows=F.when(~F.bool_or(is_overflow), F.try_sum("inserted")),
            lost_accounts=F.count_if(F.col("inserted") == 0),
            repeated_accounts=F.count_if(is_overflow | (F.col("inserted") > 1)),
        )
    )


def _count_client_policies(text: str) -> Column:
    return length_of(
        F.filter(
            "policies.useridtxt1", lambda client: contains_ignore_case(client, text)
        )
    )
