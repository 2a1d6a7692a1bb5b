"""Aggregate jobs by batch and derive batch statuses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import percent
from perilworks.functions.columns import (
    case_when,
    is_true,
    alias_columns,
    fill_null,
    array_or_empty,
    translate,
)
from perilworks.functions.times import HOUR, elapsed
from perilworks.operators.relational import (
    join_lookup,
    get_last_per_key,
    with_match_flag,
    semi_join,
    update,
)
from perilworks.operators.workflow import statuses
from perilworks.operators.workflow.jobs import report_configurations, report_status
from perilworks.operators.workflow.statuses import has_status, is_live

_STATE_COLUMNS = (
    "batch_status",
    "batch_created_ts",
    "batch_submitted_ts",
    "batch_completed_ts",
)
BATCH_COLUMNS = (
    "step_id",
    "cycle_id",
    "cycle_status",
    "configuration_id",
    "batch_id",
    "batch_type",
    *_STATE_COLUMNS,
)

# Reporting statuses for batches without live jobs, and recommended actions, keyed by stored status.
_IDLE_STATUSES = {"INITIATED": "UNSUBMITTED", "ACTIVE": "IN-PROGRESS"}
_RECOMMENDED_ACTIONS = {
    "INITIATED": "Submit Batch",
    "ACTIVE": "Recon Batch",
    "FAILED": "Review Failed Jobs",
    "ERROR": "Review Failed Jobs",
    "COMPLETED": "Proceed to Next Step",
}


def select_batches(cycle_steps: DataFrame) -> DataFrame:
    return cycle_steps.filter(F.col("batch_id").isNotNull()).select(*BATCH_COLUMNS)


def with_batch_states(cycle_steps: DataFrame, batches: DataFrame) -> DataFrame:
    """Refresh each step's batch status and timestamps from a newer batch table."""
    states = batches.dropna(subset="step_id").select("step_id", *_STATE_COLUMNS)
    updated = cycle_steps.drop(*_STATE_COLUMNS).join(states, "step_id", "left")
    return updated.select(cycle_steps.columns)


def filter_jobs_by_batches(
    jobs: DataFrame, batches: DataFrame, *batch_types: str
) -> DataFrame:
    """Return the jobs in the given batches, optionally restricted to ``batch_types``."""
    selected_batches = (
        batches.filter(F.col("batch_type").isin(*batch_types))
        if batch_types
        else batches
    )
    return semi_join(jobs, selected_batches, "batch_id")


def with_batch_type(
    jobs: DataFrame, batches: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join jobs to their batches, adding ``batch_type`` and any ``extra_columns``.

    Batches are deduplicated, so a job appears once even if several steps reference its batch.
    """
    batch_lookup = get_last_per_key(
        batches, ["batch_id"], ["step_id"], ["batch_type", *extra_columns]
    )
    return join_lookup(jobs, batch_lookup, ["batch_id"], "inner")


def reactivate_batches(
    batches: DataFrame, resubmitted: DataFrame, as_of: datetime
) -> DataFrame:
    """Set the batches referenced by ``resubmitted`` to ACTIVE so that monitoring includes them."""
    updates = {
        "batch_status": F.lit("ACTIVE"),
        "batch_submitted_ts": fill_null("batch_submitted_ts", as_of),
        "batch_completed_ts": F.lit(None),
    }
    flagged = with_match_flag(batches, resubmitted, ["batch_id"], "is_resubmitted")
    return update(flagged, F.col("is_resubmitted"), **updates).select(batches.columns)


def get_pollable_jobs(jobs: DataFrame, batches: DataFrame) -> DataFrame:
    """Return live jobs whose status may still change and whose batch and cycle are both active."""
    is_active = (F.col("batch_status") == "ACTIVE") & (
        F.col("cycle_status") == "ACTIVE"
    )
    return filter_jobs_by_batches(
        jobs.filter(is_live() & has_status(*statuses.POLLABLE)),
        batches.filter(is_active),
    )


def report_batches(batches: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Report each batch's counts, reporting status, percent complete, recommended action and age."""
    is_submitted = F.bool_or(is_true(report_status() != "UNSUBMITTED")).alias(
        "is_submitted"
    )
    config_status = F.col("report_status")
    counts = {
        "total_configs": F.count("*"),
        "fulfilled_configs": F.count_if(config_status == "FULFILLED"),
        "unfulfilled_configs": F.count_if(config_status == "UNFULFILLED"),
        **{
            n: F.sum(n)
            for n in ("total_jobs", "finished_jobs", "failed_jobs", "error_jobs")
        },
    }
    batch_stats = (
        report_configurations(jobs, is_submitted)
        .groupBy("batch_id")
        .agg(*alias_columns(**counts, is_submitted=F.bool_or("is_submitted")))
    )
    batch_status = F.col("batch_status")
    unfulfilled_configs = F.col("unfulfilled_configs")
    required_configs = F.col("fulfilled_configs") + unfulfilled_configs
    status_cases = [
        (
            F.col("total_jobs") == 0,
            F.coalesce(translate(batch_status, _IDLE_STATUSES), batch_status),
        ),
        (required_configs == 0, "SKIPPED"),
        (unfulfilled_configs == 0, "COMPLETED"),
        (~F.col("is_submitted"), "UNSUBMITTED"),
        (F.col("error_jobs") > 0, "ERROR"),
        (F.col("failed_jobs") > 0, "FAILED"),
    ]
    action = F.when(
        (batch_status == "ACTIVE") & (unfulfilled_configs > 0), "Track Jobs"
    ).otherwise(
        fill_null(translate(batch_status, _RECOMMENDED_ACTIONS), "No Action Required")
    )
    report_columns = alias_columns(
        reporting_status=case_when(status_cases, "IN-PROGRESS"),
        completion_percent=fill_null(
            F.round(percent("fulfilled_configs", required_configs), 2), 0.0
        ),
        recommended_action=action,
        age_hours=_age_hours(as_of),
    )
    with_stats = batches.join(batch_stats, "batch_id", "left").fillna(0, list(counts))
    return with_stats.select("step_id", "batch_id", *counts, *report_columns)


def build_batch_overview(cycle_steps: DataFrame, jobs: DataFrame) -> DataFrame:
    """List each batch with its cycle, stage, step and counts of skipped and outstanding work."""
    is_skipped = F.col("report_status") == "SKIPPED"
    counts = {
        "active_configs": F.count_if(~is_skipped),
        "skipped_configs": F.count_if(is_skipped),
        "all_jobs": F.sum("all_jobs"),
        "skipped_jobs": F.sum("all_jobs") - F.sum("total_jobs"),
        "unsubmitted_jobs": F.sum("unsubmitted_jobs"),
        "cancelled_jobs": F.sum("cancelled_jobs"),
        "unfinished_jobs": F.sum("total_jobs") - F.sum("finished_jobs"),
    }
    configurations = report_configurations(jobs, F.count("*").alias("all_jobs"))
    batch_stats = configurations.groupBy("batch_id").agg(*alias_columns(**counts))
    with_stats = cycle_steps.filter(F.col("batch_id").isNotNull()).join(
        batch_stats, "batch_id", "left"
    )
    name_columns = ["cycle_name", "stage_name", "step_name"]
    return with_stats.fillna(0, list(counts)).select(
        *BATCH_COLUMNS, *name_columns, *counts
    )


def reconcile_batch_statuses(batches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Derive each batch's status from its jobs and return it as ``result`` with supporting metrics.

    Unlike in the reports, a finished job fulfils its configuration here even if it was skipped.
    """
    count_columns = ["total_configs", "fulfilled_configs", "total_jobs", "live_jobs"]
    array_columns = ["unfulfilled_config_ids", "failed_job_ids", "status_counts"]
    with_stats = (
        batches.join(_aggregate_configuration_stats(jobs), "batch_id", "left")
        .join(_aggregate_job_stats(jobs), "batch_id", "left")
        .fillna(0, [*count_columns, "live_configs"])
        .withColumns({name: array_or_empty(name) for name in array_columns})
    )
    live_configs = F.col("live_configs")
    live_statuses = F.col("live_statuses")
    is_running = (
        F.size(F.array_except(live_statuses, F.lit(list(statuses.TERMINAL)))) > 0
    )
    status_cases = [
        (
            F.col("live_jobs") == 0,
            F.when(live_configs == 0, "COMPLETED").otherwise("ACTIVE"),
        ),
        (is_running, "ACTIVE"),
        (live_statuses == F.lit(["CANCELLED"]), "CANCELLED"),
        (F.array_contains(live_statuses, "ERROR"), "ERROR"),
        (F.array_contains(live_statuses, "FAILED"), "FAILED"),
        (
            (live_configs > 0) & (live_configs == F.col("fulfilled_configs")),
            "COMPLETED",
        ),
    ]
    status_columns = alias_columns(
        old_status="batch_status", result=case_when(status_cases, "ACTIVE")
    )
    return with_stats.select(
        "step_id", "batch_id", *status_columns, *count_columns, *array_columns
    )


def update_batch_statuses(
    batches: DataFrame, reconciled: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply reconciled statuses and set the completion timestamp on batches that have just ended."""
    merged = batches.join(
        reconciled.select("batch_id", "result").distinct(), "batch_id"
    )
    new_status = F.col("result")
    completed_ts = F.when(
        new_status == F.col("batch_status"), F.col("batch_completed_ts")
    ).otherwise(as_of)
    updates = {
        "batch_status": new_status,
        "batch_completed_ts": F.when(new_status != "ACTIVE", completed_ts),
    }
    return merged.withColumns(updates).select(batches.columns)


def _age_hours(as_of: datetime) -> Column:
    batch_status = F.col("batch_status")
    now = F.lit(as_of)
    has_ended = batch_status.isin("COMPLETED", "FAILED", "CANCELLED")
    return (
        F.when(batch_status == "INITIATED", elapsed("batch_created_ts", now, HOUR))
        .when(batch_status == "ACTIVE", elapsed("batch_submitted_ts", now, HOUR))
        .when(has_ended, elapsed("batch_submitted_ts", "batch_completed_ts", HOUR))
    )


def _collect_sorted(column: str, condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col(column))))


def _aggregate_configuration_stats(jobs: DataFrame) -> DataFrame:
    configurations = jobs.groupBy("batch_id", "job_configuration_id").agg(
        *alias_columns(
            live=~is_true(F.bool_or("config_skipped")),
            done=F.bool_or(has_status("FINISHED")),
        )
    )
    is_live_config = F.col("live")
    is_fulfilled = F.col("done")
    return configurations.groupBy("batch_id").agg(
        *alias_columns(
            total_configs=F.count("*"),
            live_configs=F.count_if(is_live_config),
            fulfilled_configs=F.count_if(is_live_config & is_fulfilled),
            unfulfilled_config_ids=_collect_sorted(
                "job_configuration_id", is_live_config & ~is_fulfilled
            ),
        )
    )


def _aggregate_job_stats(jobs: DataFrame) -> DataFrame:
    status_label = F.when(is_live(), fill_null("status", "UNKNOWN")).otherwise(
        "SKIPPED"
    )
    by_status = jobs.groupBy(
        "batch_id", *alias_columns(live=is_live(), label=status_label)
    ).agg(
        *alias_columns(
            jobs=F.count("*"),
            failed=_collect_sorted("job_id", is_live() & has_status("FAILED")),
        )
    )
    return by_status.groupBy("batch_id").agg(
        *alias_columns(
            total_jobs=F.sum("jobs"),
            live_jobs=F.sum(F.when(F.col("live"), F.col("jobs"))),
            live_statuses=_collect_sorted("label", F.col("live")),
            failed_job_ids=F.flatten(F.collect_list("failed")),
            status_counts=F.sort_array(
                F.collect_list(F.concat_ws("=", "label", "jobs"))
            ),
        )
    )
