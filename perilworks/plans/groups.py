"""Jobs that resolve the members, losses and simulation sets of analysis groups.

A workbook's Groupings sheet combines analyses into groups, and groups into roll-ups, so that
losses can be reported by product, by peril or for the whole book.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.operators.results import simulation_sets
from perilworks.operators.results.losses import sum_event_losses
from perilworks.operators.workbooks import groups
from perilworks.operators.workbooks.sheets import WORKBOOK_ID
from perilworks.sources.scratch import materialize
from perilworks.sources.tables import Input, read_table, read_tables


def group_classification(spark: SparkSession, data_dir: Input) -> DataFrame:
    """List each group's items and classify it as a plain group or a roll-up of groups.

    A roll-up can only run once its member groups exist, so the two kinds go into separate
    batches. Empty groups are excluded.
    """
    return groups.classify_groups(read_table(spark, data_dir, "sheet_rows")).drop(
        "cells"
    )


def group_leaf_analyses(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Flatten nested groups to their leaf items and detect circular references.

    Returns one row per group and leaf, where ``depth`` is the length of the shortest path to the
    leaf. A leaf is any item that is not itself a group in the workbook.
    """
    return groups.find_leaf_items(read_table(spark, data_dir, "sheet_rows"))


def grouping_precheck(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Resolve each group's items on the platform and check whether the group can run.

    The verdict is AMBIGUOUS if an item matches multiple analyses, NO_MEMBERS (blocking) if no item
    resolves, WARNING (non-blocking) if some are missing, and READY otherwise.
    """
    return groups.resolve_members(
        *read_tables(spark, data_dir, "sheet_rows", "analyses")
    )


def group_event_losses(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Sum the event losses of each group's leaf analyses as control totals for grouped results.

    Returns one row per group, perspective and event. An analysis is counted once even if multiple
    nested groups contain it, and ``annual_loss`` weights each loss by its event rate.
    """
    analyses, losses = read_tables(spark, data_dir, "analyses", "losses")
    leaf_analyses = analyses.filter(~F.col("is_group")).withColumnRenamed(
        "analysis_name", "leaf"
    )
    group_key = [WORKBOOK_ID, "group_name"]
    members = (
        group_leaf_analyses(spark, data_dir)
        .join(leaf_analyses, "leaf")
        .select(*group_key, "analysis_id")
    )
    return sum_event_losses(materialize(members), losses, group_key)


def simulation_set_need(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Determine whether each group requires an explicit simulation set to combine its analyses.

    A set is required if a member has period losses, or if members with the same peril and region
    use different event rate schemes.
    """
    return _assess_simulation_set_need(spark, data_dir).drop("member_ids")


def simulation_set_regions(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Resolve every region of every analysis to its simulation set and model version.

    A period-based region specifies its own set. Other regions use the set of their rate scheme,
    falling back to that of the analysis's scheme, then to the latest for their model and engine.
    """
    analyses, objects = read_tables(spark, data_dir, "analyses", "platform_objects")
    return simulation_sets.resolve_regions(analyses, objects)


def simulation_set_build(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build the simulation set for each group that requires one, in grouping request format.

    Each region's entry comes from the first member with that region. Entries that differ only in
    engine version are merged.
    """
    return simulation_sets.build_simulation_sets(
        _assess_simulation_set_need(spark, data_dir),
        simulation_set_regions(spark, data_dir),
    )


def _assess_simulation_set_need(spark: SparkSession, data_dir: Input) -> DataFrame:
    analyses = read_table(spark, data_dir, "analyses")
    return simulation_sets.check_simulation_set_required(
        grouping_precheck(spark, data_dir), analyses
    )
