"""Jobs that create sub-portfolios in the exposure databases and assign accounts to them.

Each program is imported as one base portfolio. Reinsurance applies by product and client, so base
portfolios are split by those dimensions before they are analysed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.operators.platform import inventory, split, split_check
from perilworks.operators.platform.split import PORTFOLIO_KEY
from perilworks.operators.workbooks.sheets import get_latest_workbook
from perilworks.plans.defaults import CYCLE_TYPE, PERIOD
from perilworks.plans.inputs import read_databases
from perilworks.sources.additions import ADDED_MEMBERSHIPS, ADDED_PORTFOLIOS
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, WithChanges, read_table, read_tables


def portfolio_split(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Assign the accounts of a cycle's base portfolios to sub-portfolios by rule.

    Returns one row per account and sub-portfolio. An account may match zero or more of the rules
    defined in ``operators.platform.split_rules``.
    """
    accounts = read_table(spark, data_dir, "edm_accounts").filter(
        split.is_split(period, cycle_type)
    )
    return split.assign_sub_portfolios(accounts).select(
        *PORTFOLIO_KEY, "accgrpid", "base"
    )


def portfolio_split_summary(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Report the size of each sub-portfolio and list the base portfolios that have no rules.

    Empty sub-portfolios are included. ``unassigned_accounts`` counts the accounts in a base
    portfolio that would be missed by analysing only its sub-portfolios.
    """
    accounts, objects = read_tables(spark, data_dir, "edm_accounts", "platform_objects")
    split_filter = split.is_split(period, cycle_type)
    return split.summarize_split(
        accounts.filter(split_filter),
        inventory.get_portfolios(objects).filter(split_filter),
    )


def portfolio_split_fanout(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Count the rows a legacy rule-by-rule split would insert, to explain its inflated totals.

    That split inserts an account once per location and existing membership, and drops accounts
    without locations. Both effects are counted per sub-portfolio.
    """
    return split.count_legacy_fanout(
        *read_databases(spark, data_dir, split.is_split(period, cycle_type))
    )


def portfolio_split_apply(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Create a cycle's sub-portfolios and memberships, continuing each database's ID sequences.

    Appends to the stored tables 'portfolios' and 'memberships', which are initialized from the
    platform data, and records the maximum IDs in 'id_seeds'. Only missing rows are inserted, so the
    job is idempotent. The new rows are visible to jobs that read through a ``WithChanges``.
    Returns the sub-portfolio memberships.
    """
    store = store or Store(spark)
    split_filter = split.is_split(period, cycle_type)
    accounts, objects = read_tables(spark, data_dir, "edm_accounts", "platform_objects")
    platform_portfolios = inventory.get_portfolios(objects)
    platform_memberships = split.flatten_memberships(accounts, platform_portfolios)
    with store.commit():
        portfolios, memberships = run_concurrently(
            spark,
            partial(store.start_from, "portfolios", platform_portfolios),
            partial(store.start_from, "memberships", platform_memberships),
        )
        id_seeds = materialize(split.get_max_ids(portfolios, memberships))
        planned = split.plan_sub_portfolios(portfolios.filter(split_filter)).dropna(
            subset="rule"
        )
        added_portfolios = store.append(
            "portfolios", split.build_new_portfolios(planned, portfolios, id_seeds)
        )
        sub_portfolios = materialize(
            store.read("portfolios").join(planned, PORTFOLIO_KEY, "left_semi")
        )
        new_memberships = split.build_new_memberships(
            accounts.filter(split_filter), sub_portfolios, memberships, id_seeds
        )
        added_memberships = store.append("memberships", new_memberships)
        run_concurrently(
            spark,
            partial(
                store.replace,
                "id_seeds",
                split.get_max_ids(id_seeds, added_portfolios, added_memberships),
            ),
            partial(store.append, ADDED_PORTFOLIOS, added_portfolios),
            partial(store.append, ADDED_MEMBERSHIPS, added_memberships),
        )
    return store.read("memberships").join(sub_portfolios, PORTFOLIO_KEY, "left_semi")


def portfolio_split_verify(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Apply the split, then verify against the store that the latest workbook's portfolios exist.

    Each portfolio in the cycle or the workbook is reported as EXISTED, CREATED or MISSING, with
    the counts and totals that downstream jobs will see. A rerun returns the same rows.
    """
    store = store or Store(spark)
    portfolio_split_apply(
        spark, data_dir, store=store, period=period, cycle_type=cycle_type
    )
    table_names = ("sheet_rows", "platform_objects", "edm_accounts", "edm_locations")
    sheet_rows, objects, *edm_tables = read_tables(
        spark, WithChanges(data_dir, store), *table_names
    )
    portfolios = inventory.get_portfolios(objects)
    cycle_portfolios = portfolios.filter(
        F.col("db_name").contains(f"{period}_{cycle_type}")
    )
    added_portfolios = store.read(ADDED_PORTFOLIOS)
    statuses = split_check.get_portfolio_statuses(
        get_latest_workbook(sheet_rows), cycle_portfolios, portfolios, added_portfolios
    )
    return split_check.with_portfolio_metrics(
        materialize(statuses), objects, *edm_tables
    )
