"""Read-only reports on jobs, batches and cycles.

A cycle has steps, a step may have a batch, and a batch has job configurations, which are requests
to the platform. Each attempt at a request is a job. Superseded or abandoned jobs are marked as
skipped; all other jobs are considered live.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.operators import expectations
from perilworks.operators.workflow import batch_types, batches, cycles, jobs, polls
from perilworks.operators.workflow.statuses import is_live
from perilworks.plans.defaults import AS_OF
from perilworks.plans.inputs import read_batches, read_steps
from perilworks.sources.tables import Input, read_table, read_tables


def job_report(
    spark: SparkSession, data_dir: Input, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each job with its reporting status, age, next action and parent job's status.

    The age is how long an open job has been waiting or running at ``as_of``, or the total
    duration of a job that has ended.
    """
    return jobs.report_jobs(read_table(spark, data_dir, "jobs"), as_of)


def job_config_report(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Aggregate jobs by configuration and report whether each configuration is fulfilled.

    A configuration is fulfilled once any live job has finished, regardless of earlier failures.
    """
    return jobs.report_configurations(read_table(spark, data_dir, "jobs"))


def job_list(
    spark: SparkSession,
    data_dir: Input,
    *,
    batch_id: int | None = None,
    status: str | None = None,
    skipped: bool | None = None,
) -> DataFrame:
    """List jobs with their request, batch type and cycle, optionally filtered."""
    all_jobs = read_table(spark, data_dir, "jobs").withColumn("skipped", ~is_live())
    filtered_jobs = _apply_optional_filters(
        all_jobs, batch_id=batch_id, status=status, skipped=skipped
    )
    jobs_with_batches = filtered_jobs.join(
        read_batches(spark, data_dir), "batch_id", "left"
    )
    return jobs_with_batches.select(*all_jobs.columns, "batch_type", "cycle_id")


def job_config_list(
    spark: SparkSession,
    data_dir: Input,
    *,
    batch_id: int | None = None,
    skipped: bool | None = None,
) -> DataFrame:
    """List job configurations with their open jobs and the original configuration they override."""
    configurations = jobs.list_configurations(read_table(spark, data_dir, "jobs"))
    return _apply_optional_filters(configurations, batch_id=batch_id, skipped=skipped)


def jobs_to_poll(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return the open jobs in active batches, whose platform status should be polled next."""
    all_jobs = read_table(spark, data_dir, "jobs")
    pollable_jobs = batches.get_pollable_jobs(all_jobs, read_batches(spark, data_dir))
    return pollable_jobs.select(
        "job_id", "batch_id", "workflow_id", "status", "submitted_ts"
    )


def job_latest_status(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return each polled job's latest status and progress from a batch read of the full log."""
    return polls.get_latest_statuses(read_table(spark, data_dir, "job_tracking"))


def job_status_transitions(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return status changes and time in the previous status from a batch read of the full log."""
    return polls.detect_status_changes(read_table(spark, data_dir, "job_tracking"))


def job_lineage(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Trace every job back to its first attempt through a retry chain of any length.

    Each row has the number of retries and configuration changes that led to the job, plus the size
    and latest job of its retry tree, which shows whether the request eventually succeeded.
    """
    return jobs.build_retry_lineage(read_table(spark, data_dir, "jobs"))


def job_duration_model(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Train a job duration model to distinguish overdue jobs from normally long-running ones.

    Each job's duration is predicted from its batch type and request. ``role`` indicates whether
    the job was used for training (TRAIN), is held out (TEST), or has no duration yet (SCORE).
    """
    all_jobs = read_table(spark, data_dir, "jobs")
    return expectations.predict_job_durations(all_jobs, read_batches(spark, data_dir))


def batch_report(
    spark: SparkSession, data_dir: Input, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each batch with its counts, reporting status, completion and recommended action.

    The reporting status is derived from the jobs, so it is correct even if the stored one is stale.
    """
    all_jobs = read_table(spark, data_dir, "jobs")
    return batches.report_batches(read_batches(spark, data_dir), all_jobs, as_of)


def batch_overview(
    spark: SparkSession,
    data_dir: Input,
    *,
    cycle_name: str | None = None,
    configuration_id: int | None = None,
) -> DataFrame:
    """List batches by cycle, stage and step with their outstanding work, optionally filtered."""
    steps = read_steps(spark, data_dir)
    filtered_steps = _apply_optional_filters(
        steps, cycle_name=cycle_name, configuration_id=configuration_id
    )
    return batches.build_batch_overview(
        filtered_steps, read_table(spark, data_dir, "jobs")
    )


def analysis_run_summary(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return each live analysis job's request with the platform's latest response.

    The output is formatted for display: missing values appear as N/A and long ones are truncated.
    """
    all_jobs, tracking = read_tables(spark, data_dir, "jobs", "job_tracking")
    analysis_jobs = batches.filter_jobs_by_batches(
        all_jobs, read_batches(spark, data_dir), batch_types.ANALYSIS
    )
    return jobs.summarize_analyses(analysis_jobs, tracking)


def grouping_summary(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Summarize the outcomes of live grouping and roll-up jobs per cycle, listing failed groups."""
    all_jobs = read_table(spark, data_dir, "jobs")
    return cycles.summarize_grouping_outcomes(read_batches(spark, data_dir), all_jobs)


def cycle_progress(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return each cycle's steps with their latest run, including import steps not yet created.

    A step without a run is reported as NOT_STARTED.
    """
    return cycles.build_step_progress(read_steps(spark, data_dir))


def cycle_dashboard(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return one row per cycle with its step states, active batches and open jobs.

    Cycles are ranked active first, then by recency. The top-ranked cycle is the current one.
    """
    return cycles.build_dashboard(
        read_steps(spark, data_dir), read_table(spark, data_dir, "jobs")
    )


def cycle_status_counts(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count each cycle's steps, batches and jobs by status."""
    return cycles.count_statuses(
        read_steps(spark, data_dir), read_table(spark, data_dir, "jobs")
    )


def step_history(
    spark: SparkSession,
    data_dir: Input,
    *,
    stage_num: int | None = None,
    step_num: int | None = None,
) -> DataFrame:
    """List each cycle's step runs with their durations, optionally filtered by stage or step.

    ``recency`` ranks a cycle's runs from newest to oldest.
    """
    steps = read_table(spark, data_dir, "cycle_steps")
    return cycles.build_run_history(
        _apply_optional_filters(steps, stage_num=stage_num, step_num=step_num)
    )


def _apply_optional_filters(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is None."""
    for col_name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(col_name) == value)
    return rows
