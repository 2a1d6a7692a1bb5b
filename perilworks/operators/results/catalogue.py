"""Export verification and deletion selection for the platform's results catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, alias_columns, fill_null
from perilworks.functions.json_values import json_list
from perilworks.operators.relational import (
    join_lookup,
    with_match_flag,
    with_row_number,
    union_all,
)
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.sheets import read_sheet
from perilworks.sources.scratch import materialize


def list_exported_results(analyses: DataFrame) -> DataFrame:
    """List each results database's contents, numbered with analyses before groups, then by name."""
    order_by = ["is_group", "analysis_name", "analysis_id"]
    exported = analyses.filter(F.col("rdm_name").isNotNull()).select(
        "rdm_name", *order_by, "edm_name", "settings.peril", "settings.region"
    )
    return with_row_number(exported, "position", order_by, within=["rdm_name"])


def verify_exports(export_jobs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Reconcile each export batch with its results database, marking names MATCHED, MISSING or EXTRA."""
    request_cols = alias_columns(
        rdm_name=F.get_json_object("config_data", "$.rdm_name"),
        names=json_list("config_data", "analysis_names"),
    )
    requests = materialize(export_jobs.select("batch_id", "job_id", *request_cols))
    targets = (
        requests.dropna(subset="rdm_name")
        .groupBy("batch_id")
        .agg(F.min_by("rdm_name", "job_id").alias("rdm_name"))
    )
    requested_names = requests.select(
        "batch_id", F.explode("names").alias("name")
    ).dropna()
    expected = join_lookup(requested_names, targets, ["batch_id"], "inner")
    actual = analyses.groupBy("rdm_name", F.col("analysis_name").alias("name")).agg(
        *alias_columns(copies=F.count("*"), is_group=F.bool_or("is_group"))
    )
    copies = F.sum("copies")
    is_expected = F.bool_or(F.col("copies").isNull())
    status = case_when(
        [(copies.isNull(), "MISSING"), (is_expected, "MATCHED")], "EXTRA"
    )
    return (
        union_all([expected, actual.join(targets, "rdm_name")])
        .groupBy("batch_id", "name", "rdm_name")
        .agg(
            *alias_columns(
                status=status,
                copies=fill_null(copies, 0),
                is_group=F.bool_or("is_group"),
            )
        )
    )


def summarize_export_checks(export_checks: DataFrame) -> DataFrame:
    """Return each export batch's counts by status and whether every name matched."""
    counts = {
        s.lower(): F.count_if(F.col("status") == s)
        for s in ("MATCHED", "MISSING", "EXTRA")
    }
    return export_checks.groupBy("batch_id", "rdm_name").agg(
        *alias_columns(**counts, is_exact=counts["matched"] == F.count("*"))
    )


def select_for_deletion(
    analyses: DataFrame,
    workbook: DataFrame | None = None,
    pattern: str | None = None,
    job_results: DataFrame | None = None,
) -> DataFrame:
    """Return the results that match any given criterion, each with the first matching ``reason``.

    The criteria select a workbook's analyses and groups, groups whose name contains ``pattern``,
    and results whose ``analysis_id`` is in ``job_results``.
    """
    flagged = analyses
    reasons = []
    is_group = F.col("is_group")
    if workbook is not None:
        headers = {"analysis_name": "Analysis Name", "edm_name": "Database"}
        runs = read_sheet(workbook, schema.ANALYSES, **headers)
        groups = read_sheet(workbook, schema.GROUPINGS, analysis_name="Group_Name")
        flagged = with_match_flag(flagged, runs, list(headers), "is_planned_run")
        flagged = with_match_flag(
            flagged, groups, ["analysis_name"], "is_planned_group"
        )
        reasons.append((F.col("is_planned_run"), "WORKBOOK_ANALYSIS"))
        reasons.append((is_group & F.col("is_planned_group"), "WORKBOOK_GROUP"))
    if pattern is not None:
        if not pattern:
            raise ValueError("an empty pattern would select every group")
        reasons.append(
            (is_group & F.col("analysis_name").contains(pattern), "NAME_PATTERN")
        )
    if job_results is not None:
        flagged = with_match_flag(
            flagged, job_results, ["analysis_id"], "is_job_result"
        )
        reasons.append((F.col("is_job_result"), "JOB_RESULT"))
    reason = case_when(reasons).cast("string").alias("reason")
    return flagged.select("analysis_id", "analysis_name", reason).dropna(
        subset="reason"
    )


def with_loss_row_count(df: DataFrame, losses: DataFrame) -> DataFrame:
    """Add ``loss_rows``, the number of loss records for each row's ``analysis_id``."""
    counts = losses.groupBy("analysis_id").agg(F.count("*").alias("loss_rows"))
    return join_lookup(df, counts.dropna(), ["analysis_id"]).fillna({"loss_rows": 0})
