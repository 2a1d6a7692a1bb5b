"""Cycle progress reporting and cascading deletes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    is_true,
    length_of,
    alias_columns,
    fill_null,
    collect_sorted_list,
)
from perilworks.functions.json_values import json_list
from perilworks.functions.times import SECOND, elapsed
from perilworks.operators.relational import (
    join_lookup,
    with_row_number,
    union_all,
    anti_join,
)
from perilworks.operators.workflow import batch_types, statuses
from perilworks.operators.workflow.batches import select_batches, filter_jobs_by_batches
from perilworks.operators.workflow.jobs import NOT_AVAILABLE
from perilworks.operators.workflow.statuses import has_status, is_live

NOT_STARTED = "NOT_STARTED"

# The import stage is a fixed sequence, so its steps are reported even before they are created.
IMPORT_STAGE = 3
IMPORT_STEPS = tuple(range(1, 9))


def latest_run() -> Column:
    """Return a step's highest-numbered run (the last one on ties), or null if it has no runs."""
    latest_runs = F.filter(
        "runs", lambda run: run["run_num"] == F.array_max("runs.run_num")
    )
    return F.try_element_at(latest_runs, F.lit(-1))


def build_step_progress(cycle_steps: DataFrame) -> DataFrame:
    """List each step with its latest run, adding placeholders for each cycle's missing import steps."""
    run = F.col("run")
    existing_steps = cycle_steps.withColumn("run", latest_run()).select(
        "cycle_id",
        "stage_num",
        "step_num",
        "step_name",
        *alias_columns(
            last_status=F.when(run.isNull(), NOT_STARTED).otherwise(run["status"]),
            last_run=run["run_num"],
            last_completed_ts=run["completed_ts"],
            run_count=F.size("runs").cast("bigint"),
        ),
        "batch_type",
        "batch_status",
    )
    is_import_step = (F.col("stage_num") == IMPORT_STAGE) & F.col("step_num").isin(
        *IMPORT_STEPS
    )
    existing_step_nums = F.collect_set(F.when(is_import_step, F.col("step_num")))
    placeholder_columns = alias_columns(
        stage_num=F.lit(IMPORT_STAGE),
        step_num=F.explode(F.array_except(F.lit(list(IMPORT_STEPS)), "present")),
        last_status=F.lit(NOT_STARTED),
        run_count=F.lit(0),
    )
    import_steps_by_cycle = cycle_steps.groupBy("cycle_id").agg(
        existing_step_nums.alias("present")
    )
    return union_all(
        [existing_steps, import_steps_by_cycle.select("cycle_id", *placeholder_columns)]
    )


def build_run_history(cycle_steps: DataFrame) -> DataFrame:
    """List each run with its duration, numbered newest first within its cycle."""
    step_columns = ["stage_num", "step_num", "step_name"]
    runs = cycle_steps.select(
        "cycle_id", *step_columns, F.posexplode("runs").alias("index", "run")
    )
    run_fields = ["run_num", "status", "started_ts", "started_by"]
    runs = runs.select(
        "cycle_id",
        *step_columns,
        "index",
        *[f"run.{name}" for name in run_fields],
        elapsed("run.started_ts", "run.completed_ts", SECOND).alias("duration_seconds"),
    )
    newest_first = [
        F.desc_nulls_last(n) for n in ("started_ts", "stage_num", "step_num", "index")
    ]
    numbered = with_row_number(runs, "recency", newest_first, within=["cycle_id"])
    return numbered.select(
        "cycle_id", "recency", *step_columns, *run_fields, "duration_seconds"
    )


def build_dashboard(cycle_steps: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per cycle, ranked active first and then by recency. The first is marked current."""
    open_job_counts = (
        jobs.filter(is_live() & has_status(*statuses.POLLABLE))
        .groupBy("batch_id")
        .count()
    )
    active_batches = select_batches(cycle_steps).filter(
        F.col("batch_status") == "ACTIVE"
    )
    active_batch_job_counts = active_batches.join(open_job_counts, "batch_id").select(
        "cycle_id", "count"
    )
    steps = cycle_steps.withColumns(
        {
            "status": latest_run()["status"],
            "was_completed": F.array_contains("runs.status", "COMPLETED"),
        }
    )
    counts = {
        "total_steps": F.count("step_id"),
        "ever_completed_steps": F.count_if(is_true("was_completed")),
        "completed_steps": F.count_if(has_status("COMPLETED")),
        "running_steps": F.count_if(has_status("ACTIVE")),
        "failed_steps": F.count_if(has_status("FAILED")),
        "skipped_steps": F.count_if(has_status("SKIPPED")),
        "not_started_steps": F.count("step_id") - F.count("status"),
        "batch_count": F.count("batch_id"),
        "active_batches": F.count(
            F.when(F.col("batch_status") == "ACTIVE", F.col("batch_id"))
        ),
        "open_jobs": fill_null(F.sum("count"), 0),
    }
    cycle_attributes = {
        name: F.max(name) for name in ("cycle_name", "cycle_status", "cycle_created_ts")
    }
    cycles = (
        union_all([steps, active_batch_job_counts])
        .groupBy("cycle_id")
        .agg(*alias_columns(**cycle_attributes, **counts))
    )
    sort_order = [
        F.col("cycle_status").eqNullSafe("ACTIVE").desc(),
        F.desc_nulls_last("cycle_created_ts"),
        F.desc("cycle_id"),
    ]
    is_current = (F.col("list_position") == 1).alias("is_current")
    return with_row_number(cycles, "list_position", sort_order).select(
        "cycle_id", "cycle_name", "cycle_status", "list_position", is_current, *counts
    )


def count_statuses(cycle_steps: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count steps, batches and jobs by cycle and status, including null statuses."""
    batches = select_batches(cycle_steps)
    job_status = F.when(is_live(), F.col("status")).otherwise("SKIPPED")
    job_counts = jobs.groupBy("batch_id", job_status.alias("status")).count()
    rows_by_level = {
        "STEP": cycle_steps.withColumn(
            "status", fill_null(latest_run()["status"], NOT_STARTED)
        ),
        "BATCH": batches.withColumnRenamed("batch_status", "status"),
        "JOB": job_counts.join(batches, "batch_id"),
    }
    items = union_all(
        df.withColumn("level", F.lit(level)) for level, df in rows_by_level.items()
    )
    item_count = F.sum(fill_null("count", 1)).alias("item_count")
    return items.groupBy("cycle_id", "level", "status").agg(item_count)


def summarize_grouping_outcomes(batches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize live grouping job outcomes and failed groups for each cycle with a grouping batch."""
    grouping_batches = batches.filter(
        F.col("batch_type").isin(batch_types.GROUPING, batch_types.ROLLUP)
    )
    cycle_lookup = grouping_batches.select("batch_id", "cycle_id").distinct()
    grouping_jobs = jobs.filter(is_live()).join(cycle_lookup, "batch_id")
    group_name = fill_null(
        F.get_json_object("config_data", "$.Group_Name"), NOT_AVAILABLE
    )
    aggregations = alias_columns(
        total_jobs=F.count("job_id"),
        finished_jobs=F.count_if(has_status("FINISHED")),
        failed_jobs=F.count_if(has_status("FAILED")),
        other_jobs=F.count("job_id") - F.count_if(has_status("FINISHED", "FAILED")),
        item_count=F.sum(length_of(json_list("config_data", "items"))),
        failed_groups=collect_sorted_list(group_name, "job_id", has_status("FAILED")),
    )
    return (
        union_all([grouping_jobs, grouping_batches.select("cycle_id")])
        .groupBy("cycle_id")
        .agg(*aggregations)
    )


def exclude_cycles(
    tables: Mapping[str, DataFrame], batches: DataFrame, condition: Column
) -> dict[str, DataFrame]:
    """Filter out cycles matching ``condition`` and any rows referenced only by those cycles.

    ``condition`` is a predicate on ``cycle_id`` or ``cycle_status``. ``tables`` must include
    'cycle_steps', 'sheet_rows', 'jobs' and 'job_tracking'. Any other table needs a ``batch_id`` column.
    """
    steps = tables["cycle_steps"]
    workbook_keys = ["configuration_id"]
    is_excluded = is_true(condition)
    orphaned_workbooks = (
        steps.groupBy(*workbook_keys)
        .agg(F.bool_and(is_excluded).alias("unused"))
        .filter(F.col("unused"))
    )
    removed_batches = batches.filter(is_excluded)
    removed_jobs = filter_jobs_by_batches(tables["jobs"], removed_batches)
    filtered_tables = {
        "cycle_steps": steps.filter(~is_excluded),
        "sheet_rows": join_lookup(
            tables["sheet_rows"], orphaned_workbooks, workbook_keys, "left_anti"
        ),
        "job_tracking": anti_join(tables["job_tracking"], removed_jobs, "job_id"),
    }
    for name in tables.keys() - filtered_tables.keys():
        filtered_tables[name] = anti_join(tables[name], removed_batches, "batch_id")
    return filtered_tables
