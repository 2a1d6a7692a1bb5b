"""Build new rows for the job table: jobs of a newly planned cycle and retries of existing jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    case_when,
    alias_columns,
    fill_null,
    named_struct,
    translate,
)
from perilworks.functions.json_values import json_map
from perilworks.operators.platform.inventory import (
    count_matches,
    entity_key_struct,
    has_complete_key,
)
from perilworks.operators.relational import with_row_number, union_all
from perilworks.operators.workbooks.sheets import WORKBOOK_ID
from perilworks.operators.workflow import batch_types
from perilworks.operators.workflow.batches import with_batch_type
from perilworks.operators.workflow.statuses import has_status, is_live

SUBMIT = "SUBMIT"


def max_id_subquery(df: DataFrame, id_column: str) -> Column:
    """Return the maximum of ``id_column`` as a scalar subquery, or 0 if there are no ids."""
    return fill_null(df.select(F.max(id_column)).scalar(), 0)


def assign_job_ids(planned_jobs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign the next consecutive job and configuration ids to planned jobs, in batch order."""
    order_by = [WORKBOOK_ID, _batch_order(), "section", "row_num", "config_data"]
    id_columns = {
        name: max_id_subquery(jobs, name) + F.col("number")
        for name in ("job_id", "job_configuration_id")
    }
    return (
        with_row_number(planned_jobs, "number", order_by)
        .withColumns(id_columns)
        .drop("number")
    )


def assign_batch_ids(
    numbered_jobs: DataFrame, workbooks: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return one row per new batch with the next batch id, its job count and its job id range.

    Every workbook gets a treaty batch even without treaties, since later steps depend on it.
    """
    treaty_batches = workbooks.select(
        WORKBOOK_ID, F.lit(batch_types.TREATY_CREATION).alias("batch_type")
    )
    aggregations = {
        "job_count": F.count("job_id"),
        "first_job_id": F.min("job_id"),
        "last_job_id": F.max("job_id"),
    }
    batch_rows = union_all([numbered_jobs, treaty_batches])
    batch_stats = batch_rows.groupBy(WORKBOOK_ID, "batch_type").agg(
        *alias_columns(**aggregations)
    )
    batch_id = (max_id_subquery(batches, "batch_id") + F.col("number")).alias(
        "batch_id"
    )
    numbered = with_row_number(batch_stats, "number", [WORKBOOK_ID, _batch_order()])
    return numbered.select(WORKBOOK_ID, "batch_type", batch_id, *aggregations)


def build_new_steps(
    plan: DataFrame, cycle_steps: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a step for each planned batch, numbered after the last existing step of its stage.

    Steps are assigned to the latest cycle that uses their workbook, or to a new one if none does.
    """
    stage_by_batch_type = {
        batch_type: {
            "stage_num": stage_num,
            "stage_name": stage_name,
            "position": position,
        }
        for stage_num, (stage_name, stage_batch_types) in batch_types.STAGES.items()
        for position, batch_type in enumerate(stage_batch_types, 1)
    }
    stage = translate(
        "batch_type",
        stage_by_batch_type,
        "struct<stage_num int,stage_name string,position int>",
    )
    batch_number = F.col("batch_id") - plan.select(F.min("batch_id")).scalar() + 1
    numbered = plan.select("*", F.inline(F.array(stage))).withColumn(
        "number", batch_number
    )
    existing_stages = cycle_steps.groupBy("cycle_id", "stage_num").agg(
        *alias_columns(last_step=F.max("step_num"), given_name=F.max("stage_name"))
    )
    plan_with_cycles = _assign_cycles(numbered, cycle_steps, as_of)
    return plan_with_cycles.join(
        existing_stages, ["cycle_id", "stage_num"], "left"
    ).withColumns(
        {
            "step_id": max_id_subquery(cycle_steps, "step_id") + F.col("number"),
            "stage_name": F.coalesce("given_name", "stage_name"),
            "step_num": fill_null("last_step", 0) + F.col("position"),
            "step_name": F.col("batch_type"),
            "runs": F.array(),
            "batch_status": F.lit("INITIATED"),
            "batch_created_ts": F.lit(as_of),
        }
    )


def build_new_jobs(
    numbered_jobs: DataFrame, plan: DataFrame, as_of: datetime
) -> DataFrame:
    batch_jobs = numbered_jobs.join(plan, [WORKBOOK_ID, "batch_type"])
    return batch_jobs.select(
        "job_id", "batch_id", "job_configuration_id", "config_data"
    ).withColumns(_initial_state(as_of) | {"config_skipped": F.lit(False)})


def plan_restart_actions(
    batches: DataFrame,
    jobs: DataFrame,
    platform_objects: DataFrame,
    analyses: DataFrame,
) -> DataFrame:
    """Determine restart actions and successor job ids for the live jobs of active cycles.

    Jobs that never reached the platform are submitted unchanged. Failed jobs are replaced, as are
    ended jobs whose expected artifact is missing from the platform.
    """
    live_jobs = with_batch_type(
        jobs.filter(is_live()), batches.filter(F.col("cycle_status") == "ACTIVE")
    )
    is_finished_or_cancelled = has_status("FINISHED", "CANCELLED")
    status_action = case_when(
        [
            (has_status("INITIATED", "ERROR"), SUBMIT),
            (has_status("FAILED"), "RESUBMIT"),
            (
                is_finished_or_cancelled
                & (F.col("batch_type") == batch_types.EXTRACTION),
                "RERUN",
            ),
        ]
    )
    job_columns = ["job_id", "batch_id", "batch_type"]
    expected_artifacts = products(live_jobs.filter(is_finished_or_cancelled)).filter(
        has_complete_key()
    )
    missing_artifacts = count_matches(
        expected_artifacts, platform_objects, analyses
    ).filter(F.col("matches") == 0)
    actions = union_all(
        [
            live_jobs.select(*job_columns, status_action.alias("action")).dropna(
                subset="action"
            ),
            missing_artifacts.select(
                *job_columns, F.lit("ENTITY_MISSING").alias("action")
            ),
        ]
    )
    keeps_job_id = F.col("action") == SUBMIT
    new_job_id = F.when(
        ~keeps_job_id, max_id_subquery(jobs, "job_id") + F.col("number")
    )
    numbered = with_row_number(actions, "number", [keeps_job_id, "job_id"])
    return numbered.select(*job_columns, "action", new_job_id.alias("new_job_id"))


def add_successor_jobs(
    jobs: DataFrame, actions: DataFrame, as_of: datetime
) -> DataFrame:
    """Mark each replaced job as skipped and append its successor, linked by ``parent_job_id``."""
    replacements = actions.select("job_id", "new_job_id").dropna()
    is_replaced = F.col("new_job_id").isNotNull()
    updated_jobs = jobs.join(replacements, "job_id", "left").withColumns(
        {
            "skipped": F.when(is_replaced, True).otherwise(F.col("skipped")),
            "updated_ts": F.when(is_replaced, as_of).otherwise(F.col("updated_ts")),
        }
    )
    successors = (
        jobs.join(replacements, "job_id")
        .drop("workflow_id", "last_error", "submitted_ts", "completed_ts")
        .withColumns({"parent_job_id": F.col("job_id"), "job_id": F.col("new_job_id")})
        .withColumns(_initial_state(as_of))
    )
    return union_all([updated_jobs, successors]).select(jobs.columns)


def products(batch_jobs: DataFrame) -> DataFrame:
    """Add the ``ENTITY_KEY`` of the platform artifact each job creates, based on ``batch_type``."""
    requests = batch_jobs.withColumn("request", json_map("config_data"))
    return requests.select(
        *batch_jobs.columns, F.inline(F.array(_expected_artifact(F.col("request"))))
    )


def _assign_cycles(
    numbered_plan: DataFrame, cycle_steps: DataFrame, as_of: datetime
) -> DataFrame:
    # Window partitions are small: each workbook has only one row per batch type here.
    first_number = F.min("number").over(Window.partitionBy(WORKBOOK_ID))
    new_cycle = {
        "cycle_id": max_id_subquery(cycle_steps, "cycle_id") + F.col("first_number"),
        "cycle_name": F.format_string("Workbook %d", WORKBOOK_ID),
        "cycle_status": F.lit("ACTIVE"),
        "cycle_created_ts": F.lit(as_of),
    }
    latest_cycles = cycle_steps.groupBy(WORKBOOK_ID).agg(
        F.max(F.struct(*new_cycle)).alias("cycle")
    )
    return (
        numbered_plan.withColumn("first_number", first_number)
        .join(latest_cycles, WORKBOOK_ID, "left")
        .withColumn("cycle", F.coalesce("cycle", named_struct(**new_cycle)))
        .select(*numbered_plan.columns, "cycle.*")
    )


def _batch_order() -> Column:
    return F.array_position(
        F.lit(list(batch_types.EXECUTION_ORDER)), F.col("batch_type")
    )


def _initial_state(as_of: datetime) -> dict[str, Column]:
    now = F.lit(as_of)
    return {
        "status": F.lit("INITIATED"),
        "skipped": F.lit(False),
        "created_ts": now,
        "updated_ts": now,
    }


def _expected_artifact(request: Column) -> Column:
    """Return the entity key of a job's artifact, or null if its batch type has none to look up."""
    database = request["Database"]
    entity_keys = {
        batch_types.DATABASE_CREATION: entity_key_struct("edm", database),
        batch_types.PORTFOLIO_CREATION: entity_key_struct(
            "portfolio", request["Portfolio"], database
        ),
        batch_types.TREATY_CREATION: entity_key_struct(
            "treaty", request["Treaty Name"], database
        ),
        batch_types.ANALYSIS: entity_key_struct(
            "analysis", request["Analysis Name"], database
        ),
        batch_types.GROUPING: entity_key_struct("group", request["Group_Name"]),
        batch_types.ROLLUP: entity_key_struct("group", request["Group_Name"]),
    }
    return case_when(
        (F.col("batch_type") == batch_type, key)
        for batch_type, key in entity_keys.items()
    )
