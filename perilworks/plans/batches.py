"""The batch lifecycle: planning, monitoring, reconciliation and restarts.

These jobs share the stored tables 'batches' and 'jobs', which are initialized from the input
tables. Jobs that use the same store see each other's changes. Changed rows are timestamped with
``as_of``, which defaults to the current time.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.functions.columns import alias_columns
from perilworks.operators.relational import align_columns
from perilworks.operators.workbooks import checks, documents, work_lists
from perilworks.operators.workbooks.sheets import WORKBOOK_ID
from perilworks.operators.workflow import overrides, submissions
from perilworks.operators.workflow.batches import (
    select_batches,
    reconcile_batch_statuses,
    reactivate_batches,
    get_pollable_jobs,
    update_batch_statuses,
)
from perilworks.operators.workflow.jobs import (
    detect_status_updates,
    apply_status_updates,
)
from perilworks.plans.inputs import read_batches
from perilworks.sources.schemas import SCHEMAS
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, WithChanges, read_table, read_tables

_CONFIGURATION_COLUMNS = ["job_configuration_id", "batch_id", "config_data"]


def batch_plan_create(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Create batches and jobs for each valid workbook and append them with consecutive ids.

    A workbook gets one batch per batch type and one job per database, portfolio, treaty,
    analysis, group or export. Each batch gets a step in the workbook's cycle. Steps, batches,
    jobs and 'job_configurations' are committed together. Workbooks already planned in this store
    are skipped. Returns the full stored 'batch_plan' table.
    """
    store, as_of = store or Store(spark), as_of or datetime.now(UTC)
    overlay = WithChanges(data_dir, store)
    sheet_rows, steps, initial_jobs = read_tables(
        spark, overlay, "sheet_rows", "cycle_steps", "jobs"
    )

    def find_unplanned_workbooks() -> DataFrame:
        profiles = checks.profile_sheets(sheet_rows)
        validation = documents.summarize_validation(
            sheet_rows, profiles, checks.run_all_checks(sheet_rows, profiles)
        )
        valid_workbooks = validation.filter(F.col("status") == documents.VALID).select(
            WORKBOOK_ID
        )
        if "batch_plan" in store:
            valid_workbooks = valid_workbooks.join(
                store.read("batch_plan"), WORKBOOK_ID, "left_anti"
            )
        return materialize(valid_workbooks)

    with store.commit():
        workbooks, candidate_jobs, batches, jobs, steps = run_concurrently(
            spark,
            find_unplanned_workbooks,
            lambda: materialize(work_lists.plan_jobs(sheet_rows)),
            partial(store.start_from, "batches", read_batches(spark, overlay)),
            partial(store.start_from, "jobs", initial_jobs),
            partial(store.start_from, "cycle_steps", steps),
        )
        planned_jobs = submissions.assign_job_ids(
            candidate_jobs.join(workbooks, WORKBOOK_ID, "left_semi"), jobs
        )
        plan = store.append(
            "batch_plan", submissions.assign_batch_ids(planned_jobs, workbooks, batches)
        )
        new_steps = align_columns(
            submissions.build_new_steps(plan, steps, as_of), steps
        )
        new_batches = select_batches(store.append("cycle_steps", new_steps))
        new_jobs = submissions.build_new_jobs(planned_jobs, plan, as_of)
        run_concurrently(
            spark,
            partial(store.append, "batches", new_batches),
            partial(store.append, "jobs", align_columns(new_jobs, jobs)),
            partial(
                store.append,
                "job_configurations",
                new_jobs.select(_CONFIGURATION_COLUMNS),
            ),
        )
    return store.read("batch_plan")


def monitor_active_jobs(
    spark: SparkSession, data_dir: Input, *, store: Store | None = None
) -> DataFrame:
    """Merge the latest polled status into the open jobs of active batches.

    Changes are appended to 'job_status_changes'. The merge is idempotent: reprocessing the same
    log finds no changes and leaves the job table untouched. Returns all jobs after the merge.
    """
    store = store or Store(spark)
    overlay = WithChanges(data_dir, store)
    jobs, tracking = read_tables(spark, overlay, "jobs", "job_tracking")
    with store.commit():
        changes = detect_status_updates(
            get_pollable_jobs(jobs, read_batches(spark, overlay)), tracking
        )
        changes = store.append("job_status_changes", changes)
        if changes.isEmpty():
            merged = store.start_from("jobs", jobs)
        else:
            merged = store.replace("jobs", apply_status_updates(jobs, changes))
    return merged.join(changes.select("job_id", "old_status"), "job_id", "left").select(
        "job_id",
        "batch_id",
        F.coalesce("old_status", "status").alias("old_status"),
        "status",
        "completed_ts",
        "updated_ts",
        F.col("old_status").isNotNull().alias("changed"),
    )


def batch_reconcile(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Derive each batch's status from its jobs, update the batch, and log the decision.

    A batch stays ACTIVE while a live job is open, and is COMPLETED once every live configuration
    has a finished job and nothing has failed. A JSON summary is appended to 'batch_reconcile_log'.
    """
    store = store or Store(spark)
    as_of = as_of or datetime.now(UTC)
    overlay = WithChanges(data_dir, store)
    batches = read_batches(spark, overlay)
    decisions = materialize(
        reconcile_batch_statuses(batches, read_table(spark, overlay, "jobs"))
    )
    summary = F.to_json(
        F.struct(*decisions.drop("step_id", "batch_id", "result").columns)
    )
    log = decisions.select(
        "batch_id", "result", *alias_columns(logged_ts=F.lit(as_of), summary=summary)
    )
    with store.commit():
        run_concurrently(
            spark,
            partial(store.append, "batch_reconcile_log", log),
            partial(
                store.replace,
                "batches",
                update_batch_statuses(batches, decisions, as_of),
            ),
        )
    return decisions


def batch_resubmit(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Restart the batches of active cycles: find jobs to submit and replace those needing a retry.

    Jobs that never reached the platform are marked SUBMIT. Failed jobs (RESUBMIT), extractions
    (RERUN) and jobs whose artifact is missing (ENTITY_MISSING) get a successor. Successors are
    added, their parents marked as skipped and their batches set to ACTIVE in a single commit.
    """
    store = store or Store(spark)
    as_of = as_of or datetime.now(UTC)
    overlay = WithChanges(data_dir, store)
    jobs, platform_objects, analyses = read_tables(
        spark, overlay, "jobs", "platform_objects", "analyses"
    )
    batches = read_batches(spark, overlay)
    actions = submissions.plan_restart_actions(
        batches, jobs, platform_objects, analyses
    )
    replacements = actions.dropna(subset="new_job_id")
    with store.commit():
        run_concurrently(
            spark,
            partial(
                store.replace,
                "jobs",
                submissions.add_successor_jobs(jobs, replacements, as_of),
            ),
            partial(
                store.replace,
                "batches",
                reactivate_batches(batches, replacements, as_of),
            ),
        )
    return actions


def job_override(
    spark: SparkSession,
    data_dir: Input,
    *,
    request_file: str | None = None,
    store: Store | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply operator requests to skip or resubmit jobs, optionally with a corrected configuration.

    Requests are read from 'override_requests', or from a JSON Lines ``request_file`` with the same
    schema, where ``action`` defaults to RESUBMIT. A SKIP or a new ``config_data`` requires a
    ``reason``. Each job's outcome and new ids are returned and appended to 'job_overrides', and
    batches that get a new job become ACTIVE. A rejected request does not block the others.
    Requests for already skipped jobs are rejected, so the same requests can safely be rerun.
    """
    store = store or Store(spark)
    as_of = as_of or datetime.now(UTC)
    overlay = WithChanges(data_dir, store)
    jobs = read_table(spark, overlay, "jobs")
    batches = read_batches(spark, overlay)
    if request_file:
        requests = spark.read.json(
            request_file, SCHEMAS["override_requests"], mode="FAILFAST"
        )
        requests = requests.fillna({"action": overrides.RESUBMIT})
    else:
        requests = read_table(spark, overlay, "override_requests")
    with store.commit():
        decisions = store.append(
            "job_overrides", overrides.resolve_override_requests(requests, jobs)
        )
        replacements = decisions.dropna(subset="new_job_id")
        run_concurrently(
            spark,
            partial(
                store.replace, "jobs", overrides.apply_overrides(jobs, decisions, as_of)
            ),
            partial(
                store.replace,
                "batches",
                reactivate_batches(batches, replacements, as_of),
            ),
            partial(
                store.append,
                "job_configurations",
                overrides.build_override_configurations(decisions),
            ),
        )
    return decisions
