"""Reports on individual jobs, job configurations and retry lineage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import percent
from perilworks.functions.columns import (
    case_when,
    is_true,
    alias_columns,
    fill_null,
    translate,
)
from perilworks.functions.json_values import json_fields
from perilworks.functions.text import non_empty, truncate_text
from perilworks.functions.times import HOUR, MINUTE, elapsed, parse_iso_timestamp
from perilworks.operators.graphs import resolve_roots
from perilworks.operators.relational import join_lookup, semi_join
from perilworks.operators.workbooks.schema import TREATY_HEADERS
from perilworks.operators.workflow import polls, statuses
from perilworks.operators.workflow.statuses import count_live, has_status, is_live

NOT_AVAILABLE = "N/A"
CELL_WIDTH = 30

# Recommended next action for a job, keyed by reporting status.
NEXT_ACTIONS = {
    "UNSUBMITTED": "SUBMIT",
    "ACTIVE": "TRACK",
    "FINISHED": "NONE",
    "FAILED": "RESUBMIT_OR_SKIP",
    "CANCELLED": "SKIP_OR_RESUBMIT",
    "ERROR": "RESUBMIT_OR_SKIP",
    "SKIPPED": "RECONCILE",
}


def report_status() -> Column:
    """Return a job's reporting status, or null if it is unknown or was skipped during cancellation."""
    return case_when(
        [
            (F.col("status").isNull(), None),
            (
                ~is_live(),
                F.when(~has_status(*statuses.CANCELLATION_IN_PROGRESS), "SKIPPED"),
            ),
            (has_status("INITIATED"), "UNSUBMITTED"),
            (has_status(*statuses.TERMINAL), F.col("status")),
        ],
        "ACTIVE",
    )


def report_jobs(jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each job's reporting status, age in that status, next action and parent status."""
    parents = jobs.select(
        *alias_columns(parent_job_id="job_id", parent_status="status")
    )
    # Join parentless jobs to themselves to avoid skew: null keys would put most jobs in one partition.
    with_parent = jobs.withColumns(
        {
            "has_parent": F.col("parent_job_id").isNotNull(),
            "parent_job_id": F.coalesce("parent_job_id", "job_id"),
            "report_status": report_status(),
        }
    ).join(parents, "parent_job_id", "left")
    status, now = F.col("report_status"), F.lit(as_of)
    age_cases = [
        (status == "UNSUBMITTED", elapsed("created_ts", now, HOUR)),
        (status == "ACTIVE", elapsed("submitted_ts", now, HOUR)),
        (status.isin(*statuses.ENDED), elapsed("submitted_ts", "completed_ts", HOUR)),
        (status.isNotNull(), elapsed("created_ts", "updated_ts", HOUR)),
    ]
    report_columns = alias_columns(
        age_hours=case_when(age_cases),
        next_action=translate(status, NEXT_ACTIONS),
        is_terminal=~status.isin("UNSUBMITTED", "ACTIVE"),
        is_successful=is_live() & has_status("FINISHED"),
        needs_attention=has_status(*statuses.UNSUCCESSFUL),
        parent_status=F.when(F.col("has_parent"), F.col("parent_status")),
    )
    return with_parent.select("job_id", "batch_id", "report_status", *report_columns)


def report_configurations(jobs: DataFrame, *extra_aggregations: Column) -> DataFrame:
    """Count jobs per configuration. A configuration is fulfilled once any of its live jobs finishes."""
    finished_count = count_live("FINISHED")
    status_cases = [
        (F.bool_or("config_skipped"), "SKIPPED"),
        (finished_count > 0, "FULFILLED"),
    ]
    aggregations = alias_columns(
        total_jobs=count_live(),
        unsubmitted_jobs=count_live("INITIATED"),
        finished_jobs=finished_count,
        failed_jobs=count_live("FAILED"),
        cancelled_jobs=count_live("CANCELLED"),
        error_jobs=count_live("ERROR"),
        skipped_jobs=F.count_if(
            ~is_live() & F.col("override_configuration_id").isNull()
        ),
        report_status=case_when(status_cases, "UNFULFILLED"),
        progress_percent=fill_null(
            F.round(percent(finished_count, count_live()), 2), 0.0
        ),
    )
    return jobs.groupBy("job_configuration_id", "batch_id").agg(
        *aggregations, *extra_aggregations
    )


def list_configurations(jobs: DataFrame) -> DataFrame:
    """List each configuration with its payload, open job count and the root configuration it overrides.

    ``overrides`` is the depth from that root. As with retries, a parent must be an existing,
    older configuration.
    """
    key = "job_configuration_id"
    configurations = jobs.groupBy(key).agg(
        *alias_columns(
            batch_id=F.min("batch_id"),
            config_data=F.min("config_data"),
            skipped=is_true(F.bool_or("config_skipped")),
            open_jobs=count_live() - count_live(*statuses.ENDED),
            parent=F.max("parent_configuration_id"),
            replaced_by=F.max("override_configuration_id"),
        )
    )
    existing_ids = configurations.select(F.col(key).alias("parent"))
    children = semi_join(
        configurations.filter(F.col("parent") < F.col(key)), existing_ids, "parent"
    )
    edges = children.select(
        *alias_columns(node=key, ancestor="parent", overrides=F.lit(1))
    )
    roots = resolve_roots(edges, ["overrides"]).withColumnRenamed("node", key)
    lineage = configurations.join(roots, key, "left").fillna({"overrides": 0})
    return lineage.withColumn("original_id", F.coalesce("ancestor", key)).drop(
        "parent", "ancestor"
    )


def build_retry_lineage(jobs: DataFrame) -> DataFrame:
    """Return each job's root job and retry depth, plus the size and latest job of its retry tree.

    A parent must be an existing, older job, which keeps the graph acyclic.
    """
    parents = jobs.select(
        *alias_columns(
            parent_job_id="job_id", parent_configuration="job_configuration_id"
        )
    )
    config_changed = F.col("job_configuration_id") != F.col("parent_configuration")
    edges = (
        jobs.filter(F.col("parent_job_id") < F.col("job_id"))
        .join(parents, "parent_job_id")
        .select(
            *alias_columns(node="job_id", ancestor="parent_job_id"),
            *alias_columns(depth=F.lit(1), config_changes=config_changed.cast("int")),
        )
    )
    roots = resolve_roots(edges, ["depth", "config_changes"]).withColumnRenamed(
        "node", "job_id"
    )
    lineage = jobs.join(roots, "job_id", "left").select(
        "job_id",
        F.coalesce("ancestor", "job_id").alias("root_job_id"),
        *alias_columns(
            depth=fill_null("depth", 0), config_changes=fill_null("config_changes", 0)
        ),
        "status",
    )
    stats_by_root = lineage.groupBy("root_job_id").agg(
        *alias_columns(
            family_size=F.count("*"),
            latest_job_id=F.max("job_id"),
            latest_status=F.max_by("status", "job_id"),
        )
    )
    return join_lookup(lineage.drop("status"), stats_by_root, ["root_job_id"])


def summarize_analyses(analysis_jobs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Summarize each live analysis job's request and its latest poll response from the platform."""
    request_fields = json_fields(
        "config_data",
        analysis_name="Analysis Name",
        portfolio="Portfolio",
        db_name="Database",
        profile="Analysis Profile",
        **{header: header for header in TREATY_HEADERS},
    )
    with_latest_poll = (
        analysis_jobs.filter(is_live())
        .select("job_id", "batch_id", request_fields)
        .join(polls.get_latest_polls(tracking, "tracking_data"), "job_id", "left")
        .select("*", json_fields("tracking_data", started="startedAt", ended="endedAt"))
    )
    treaties = non_empty(F.concat_ws(", ", *map(non_empty, TREATY_HEADERS)))
    summary_columns = alias_columns(
        analysis_name=fill_null("analysis_name", NOT_AVAILABLE),
        portfolio=fill_null("portfolio", NOT_AVAILABLE),
        db_name=fill_null("db_name", NOT_AVAILABLE),
        profile=truncate_text(fill_null("profile", NOT_AVAILABLE), CELL_WIDTH),
        treaties=truncate_text(fill_null(treaties, "None"), CELL_WIDTH),
        polled_status=fill_null("job_status", NOT_AVAILABLE),
        progress=fill_null(polls.parse_progress(), 0),
        duration_minutes=elapsed(
            parse_iso_timestamp("started"), parse_iso_timestamp("ended"), MINUTE
        ),
    )
    return with_latest_poll.select("job_id", "batch_id", *summary_columns)


def detect_status_updates(monitored_jobs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return a status update for each monitored job whose latest poll differs from its stored status."""
    update_columns = alias_columns(
        old_status="status", new_status="job_status", changed_ts="tracked_ts"
    )
    return (
        monitored_jobs.join(polls.get_latest_polls(tracking), "job_id")
        .filter(F.col("job_status") != F.col("status"))
        .select("job_id", "batch_id", *update_columns)
    )


def apply_status_updates(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply status updates and set the completion timestamp on jobs that have ended."""
    merged = jobs.join(
        updates.select("job_id", "new_status", "changed_ts"), "job_id", "left"
    )
    has_ended = is_true(F.col("new_status").isin(*statuses.ENDED))
    return merged.withColumns(
        {
            "status": F.coalesce("new_status", "status"),
            "updated_ts": F.coalesce("changed_ts", "updated_ts"),
            "completed_ts": F.when(has_ended, F.col("changed_ts")).otherwise(
                F.col("completed_ts")
            ),
        }
    ).select(jobs.columns)
