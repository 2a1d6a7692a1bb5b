"""Classify analysis groups, resolve their members, and check whether they are ready to run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    case_when,
    is_true,
    alias_columns,
    collect_sorted_list,
)
from perilworks.operators.graphs import find_reachable_leaves
from perilworks.operators.relational import join_lookup, with_match_flag, union_all
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.sheets import (
    WORKBOOK_ID,
    last_value_where,
    read_groupings,
    read_sheet,
)
from perilworks.sources.scratch import materialize

ANALYSIS_ONLY = "ANALYSIS_ONLY"
ROLLUP = "ROLLUP"

_GROUP_ROW_KEY = (WORKBOOK_ID, "row_num", "group_name")


def get_result_names(sheet_rows: DataFrame) -> DataFrame:
    """Return named analysis and group rows with ``name``, ``is_group`` and, for analyses, ``db_name``."""
    analyses = read_sheet(
        sheet_rows, schema.ANALYSES, name="Analysis Name", db_name="Database"
    )
    groups = read_sheet(sheet_rows, schema.GROUPINGS, name="Group_Name")
    analyses = analyses.withColumn("is_group", F.lit(False))
    return union_all([analyses, groups.withColumn("is_group", F.lit(True))]).dropna(
        subset="name"
    )


def classify_groups(sheet_rows: DataFrame) -> DataFrame:
    """Count the nested groups in each Groupings row that has items, and derive its ``kind``."""
    items = read_groupings(sheet_rows).withColumn("name", F.explode("items"))
    group_names = read_sheet(sheet_rows, schema.GROUPINGS, name="Group_Name")
    subgroup_count = F.count_if("is_group")
    return (
        with_match_flag(items, group_names, [WORKBOOK_ID, "name"], "is_group")
        .groupBy(WORKBOOK_ID, "row_num", "group_name", "items", "cells")
        .agg(
            subgroup_count.cast("int").alias("group_items"),
            F.when(subgroup_count > 0, ROLLUP).otherwise(ANALYSIS_ONLY).alias("kind"),
        )
    )


def find_leaf_items(sheet_rows: DataFrame) -> DataFrame:
    """Return each group's leaf (non-group) items at any depth, and flag circular groups."""
    items = read_groupings(sheet_rows).dropna(subset="group_name")
    items = items.select(WORKBOOK_ID, "group_name", F.explode("items").alias("name"))
    items = materialize(
        join_lookup(items, get_result_definitions(sheet_rows), [WORKBOOK_ID, "name"])
    )

    edge_cols = alias_columns(
        source="group_name", target="name", is_leaf=~is_true("is_group")
    )
    leaves, circular_groups = find_reachable_leaves(
        items.select(WORKBOOK_ID, *edge_cols), [WORKBOOK_ID]
    )
    analyses = items.filter("is_analysis").select(
        WORKBOOK_ID, F.col("name").alias("leaf")
    )
    leaves = with_match_flag(leaves, analyses, [WORKBOOK_ID, "leaf"], "is_analysis")
    leaves = with_match_flag(
        leaves, circular_groups, [WORKBOOK_ID, "node"], "is_circular"
    )
    return leaves.withColumnRenamed("node", "group_name")


def resolve_members(sheet_rows: DataFrame, analyses: DataFrame) -> DataFrame:
    """Resolve each named, non-empty group to analysis IDs, and list missing or ambiguous items.

    An item that the workbook defines as an analysis must come from that analysis's database.
    """
    groups = read_groupings(sheet_rows).filter(
        F.col("group_name").isNotNull() & (F.size("items") > 0)
    )
    # Prepend the group name so the same lookup also checks whether the group already exists.
    names = F.array_prepend(F.array_distinct("items"), F.col("group_name"))
    items = groups.select(*_GROUP_ROW_KEY, F.posexplode(names).alias("pos", "name"))
    is_item = F.col("pos") > 0
    match_count = F.col("candidates")
    scope = F.when(is_item & ~F.col("is_group"), F.col("db_name"))
    enriched_items = join_lookup(
        items, get_result_definitions(sheet_rows), [WORKBOOK_ID, "name"]
    )

    def collect_items(col_name: str, condition: Column) -> Column:
        return collect_sorted_list(col_name, "pos", is_item & condition)

    item_lists = {
        "member_ids": collect_items("analysis_id", match_count == 1),
        "missing_items": collect_items("name", match_count.isNull()),
        "ambiguous_items": collect_items("name", match_count > 1),
    }
    resolved = (
        join_lookup(
            enriched_items.withColumn("scope", scope),
            _count_candidates(analyses),
            ["name", "scope"],
        )
        .groupBy(*_GROUP_ROW_KEY)
        .agg(
            *alias_columns(
                **item_lists,
                already_exists=F.bool_or(~is_item & match_count.isNotNull())
            )
        )
    )
    cases = [
        (F.size("ambiguous_items") > 0, "AMBIGUOUS"),
        (F.size("member_ids") == 0, "NO_MEMBERS"),
        (F.size("missing_items") > 0, "WARNING"),
    ]
    status = case_when(cases, "READY").alias("verdict")
    return resolved.select(*_GROUP_ROW_KEY, *item_lists, status, "already_exists")


def get_result_definitions(sheet_rows: DataFrame) -> DataFrame:
    """Return ``is_group``, ``is_analysis`` and ``db_name`` per workbook and result name."""
    aggregations = alias_columns(
        is_group=F.bool_or("is_group"),
        is_analysis=F.bool_or(~F.col("is_group")),
        db_name=last_value_where("db_name", F.col("db_name").isNotNull()),
    )
    return get_result_names(sheet_rows).groupBy(WORKBOOK_ID, "name").agg(*aggregations)


def _count_candidates(analyses: DataFrame) -> DataFrame:
    """Count analyses by name, both per database and across all databases (null ``scope``)."""
    scopes = F.array_distinct(F.array(F.lit(None), F.col("edm_name")))
    return (
        analyses.select(
            "analysis_id", *alias_columns(name="analysis_name", scope=F.explode(scopes))
        )
        .groupBy("name", "scope")
        .agg(*alias_columns(candidates=F.count("*"), analysis_id=F.min("analysis_id")))
    )
