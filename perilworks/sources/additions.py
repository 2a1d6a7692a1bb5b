"""Portfolios and memberships added to the exposure databases by the portfolio split.

New rows are stored separately and merged on read, so a split never rewrites the accounts table.
Records that already exist in the base table are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, array_or_empty

ADDED_PORTFOLIOS = "added_portfolios"
ADDED_MEMBERSHIPS = "added_memberships"


def with_portfolios(platform_objects: DataFrame, added: DataFrame) -> DataFrame:
    """Merge added portfolios into the inventory. They have no platform-assigned object ids yet."""
    details = F.to_json(F.struct("portinfoid"))
    portfolios = added.select(
        "db_name",
        *alias_columns(kind=F.lit("portfolio"), name="portname", details=details)
    )
    new_portfolios = portfolios.join(
        platform_objects, ["kind", "db_name", "name"], "left_anti"
    )
    return platform_objects.unionByName(new_portfolios, allowMissingColumns=True)


def with_memberships(accounts: DataFrame, added: DataFrame) -> DataFrame:
    join_keys = ["accgrpid", "db_name"]
    membership = F.struct("portacctid", "portname")
    added_by_account = added.groupBy(join_keys).agg(
        F.sort_array(F.collect_list(membership)).alias("added")
    )
    new_memberships = F.filter(
        array_or_empty("added"),
        lambda x: ~F.array_contains("portfolios.portname", x["portname"]),
    )
    joined_df = accounts.join(added_by_account, join_keys, "left")
    return joined_df.withColumn(
        "portfolios", F.concat("portfolios", new_memberships)
    ).select(accounts.columns)


# Maps each input table to its stored additions table and merge function.
ADDITIONS = {
    "platform_objects": (ADDED_PORTFOLIOS, with_portfolios),
    "edm_accounts": (ADDED_MEMBERSHIPS, with_memberships),
}
