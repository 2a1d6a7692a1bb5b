"""Housekeeping jobs that delete cycles, results and databases from the stored tables.

Input tables are never modified: a table missing from the store starts as a copy of its input.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.functions.columns import alias_columns
from perilworks.operators.relational import (
    create_literal_df,
    with_match_flag,
    union_all,
    anti_join,
)
from perilworks.operators.results.catalogue import (
    select_for_deletion,
    with_loss_row_count,
)
from perilworks.operators.workbooks.schema import DATABASES
from perilworks.operators.workbooks.sheets import (
    WORKBOOK_ID,
    get_latest_workbook,
    read_sheet,
)
from perilworks.operators.workflow import reruns
from perilworks.operators.workflow.batches import reactivate_batches
from perilworks.operators.workflow.cycles import exclude_cycles
from perilworks.operators.workflow.submissions import add_successor_jobs
from perilworks.plans.inputs import read_batches
from perilworks.sources.additions import ADDED_MEMBERSHIPS, ADDED_PORTFOLIOS
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, WithChanges, read_table, read_tables

# Maps each cycle table to the key column that references its parent.
_OWNER_COLUMNS = {
    "cycle_steps": "cycle_id",
    "sheet_rows": WORKBOOK_ID,
    "jobs": "batch_id",
    "job_tracking": "job_id",
}
# Tables that the batch jobs may have added to the store.
_BATCH_TABLES = (
    "batches",
    "batch_plan",
    "batch_reconcile_log",
    "job_configurations",
    "job_overrides",
    "job_status_changes",
)
# Maps each table holding exposure database rows to the name of its row count column.
_DATABASE_TABLES = {
    "platform_objects": "objects",
    "edm_accounts": "accounts",
    "edm_locations": "locations",
}
# Tables that the portfolio split may have added to the store.
_SPLIT_TABLES = (
    "portfolios",
    "memberships",
    "id_seeds",
    ADDED_PORTFOLIOS,
    ADDED_MEMBERSHIPS,
)
_RESULT_TABLES = ("analyses", "losses")


def cycle_purge(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    cycle_id: int | None = None,
) -> DataFrame:
    """Delete archived cycles with their workbooks, jobs and polls, and return per-table counts.

    If ``cycle_id`` is given, only that cycle is deleted, regardless of status. Workbooks still used
    by another cycle are retained. All tables are updated in one commit, so an interrupted purge
    leaves no orphaned rows and can be rerun.
    """
    store = store or Store(spark)
    overlay = WithChanges(data_dir, store)
    tables_before = {name: read_table(spark, overlay, name) for name in _OWNER_COLUMNS}
    tables_before |= {name: store.read(name) for name in _BATCH_TABLES if name in store}
    is_archived = F.col("cycle_status") == "ARCHIVED"
    purge_filter = is_archived if cycle_id is None else F.col("cycle_id") == cycle_id
    _replace_tables_atomically(
        store, exclude_cycles(tables_before, read_batches(spark, overlay), purge_filter)
    )

    def count_rows(name: str) -> DataFrame:
        counts_after = alias_columns(
            rows_after=F.count("*"), keys_after=F.count_distinct(_OWNER_COLUMNS[name])
        )
        counts = [
            tables_before[name].agg(F.count("*").alias("rows_before")),
            store.read(name).agg(*counts_after),
        ]
        return union_all(counts).withColumn("table_name", F.lit(name))

    rows_before = F.sum("rows_before")
    rows_after = F.sum("rows_after")
    metrics = alias_columns(
        rows_before=rows_before,
        rows_deleted=rows_before - rows_after,
        rows_after=rows_after,
        keys_after=F.sum("keys_after"),
    )
    return (
        union_all(map(count_rows, _OWNER_COLUMNS)).groupBy("table_name").agg(*metrics)
    )


def bulk_delete_results(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    by: Sequence[str] | None = None,
    configuration_id: int | None = None,
    pattern: str = "Draft",
    job_ids: Sequence[int] | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Delete a workbook's results and groups whose names match ``pattern``, with their losses.

    A result cannot be created while another has the same name, so this unblocks a rerun. The
    latest workbook is used unless ``configuration_id`` is given. With ``job_ids``, only those jobs'
    results are deleted instead. ``by`` overrides the criteria with any combination of 'workbook',
    'pattern' and 'jobs'. The selected results are written to 'deleted_results' before anything is
    deleted; ``dry_run`` stops after that write.
    """
    if by is None:
        by = ["workbook", "pattern"] if job_ids is None else ["jobs"]
    if unknown := set(by) - {"workbook", "pattern", "jobs"}:
        raise ValueError(f"results cannot be chosen by {sorted(unknown)}")
    store = store or Store(spark)
    overlay = WithChanges(data_dir, store)
    analyses, losses = read_tables(spark, overlay, *_RESULT_TABLES)
    criteria = {"pattern": pattern} if "pattern" in by else {}
    if "workbook" in by:
        criteria["workbook"] = _read_workbook(spark, overlay, configuration_id)
    if "jobs" in by:
        batches = read_batches(spark, overlay)
        jobs = read_table(spark, overlay, "jobs")
        criteria["job_results"] = reruns.plan_reruns(
            batches, jobs, analyses, job_ids or []
        )
    selected = select_for_deletion(analyses, **criteria)
    results_to_delete = store.replace(
        "deleted_results", with_loss_row_count(selected, losses)
    )
    if not (dry_run or results_to_delete.isEmpty()):
        _delete_results(overlay, results_to_delete)
    return results_to_delete


def analysis_rerun(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    job_ids: Sequence[int] | None = None,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Rerun analysis and grouping jobs by deleting their results and creating successor jobs.

    Without ``job_ids``, all live analysis and grouping jobs in active cycles are rerun. Jobs in
    progress are marked WAIT and skipped. The plan is written to 'rerun_plan' before anything
    changes; ``dry_run`` stops after that write. Deletions, successor jobs and reactivated batches
    are then committed atomically.
    """
    store = store or Store(spark)
    as_of = as_of or datetime.now(UTC)
    overlay = WithChanges(data_dir, store)
    jobs, analyses, losses = read_tables(spark, overlay, "jobs", *_RESULT_TABLES)
    batches = read_batches(spark, overlay)
    candidates = reruns.with_new_job_ids(
        reruns.plan_reruns(batches, jobs, analyses, job_ids), jobs
    )
    jobs_to_restart = candidates.filter(F.col("action") != reruns.WAIT)
    batch_status = F.when(F.col("is_restarted"), "ACTIVE").otherwise(
        F.col("batch_status")
    )
    plan = with_match_flag(
        with_loss_row_count(candidates, losses),
        jobs_to_restart,
        ["batch_id"],
        "is_restarted",
    )
    outcome_columns = alias_columns(
        deleted_analysis_id="analysis_id", loss_rows="loss_rows"
    )
    outcome_columns += alias_columns(new_job_id="new_job_id", batch_status=batch_status)
    job_columns = ["job_id", "batch_id", "matches", "action"]
    plan = store.replace("rerun_plan", plan.select(*job_columns, *outcome_columns))
    if not dry_run:
        with store.commit():
            _delete_results(overlay, jobs_to_restart)
            updated_tables = {
                "jobs": add_successor_jobs(jobs, plan, as_of),
                "batches": reactivate_batches(batches, jobs_to_restart, as_of),
            }
            _replace_tables_atomically(store, updated_tables)
    return plan


def bulk_delete_databases(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    configuration_id: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Delete the exposure databases listed in a workbook, so its cycle can restart from scratch.

    The delete cascades to their portfolios, treaties, accounts and locations. The databases are
    recorded in 'deleted_databases' before anything is deleted; ``dry_run`` stops after that write.
    """
    store = store or Store(spark)
    overlay = WithChanges(data_dir, store)
    source_tables = {
        name: read_table(spark, overlay, name) for name in _DATABASE_TABLES
    }
    source_tables |= {name: store.read(name) for name in _SPLIT_TABLES if name in store}
    tables = {
        name: df.withColumn("database", _database_name_column(name))
        for name, df in source_tables.items()
    }
    workbook_databases = read_sheet(
        _read_workbook(spark, overlay, configuration_id), DATABASES, database="Database"
    )
    row_indicators = union_all(
        tables[name].select("database", F.lit(1).alias(label))
        for name, label in _DATABASE_TABLES.items()
    )
    aggregations = [F.count(label).alias(label) for label in _DATABASE_TABLES.values()]
    row_counts = row_indicators.groupBy("database").agg(*aggregations)
    databases_to_delete = store.replace(
        "deleted_databases",
        row_counts.join(workbook_databases, "database", "left_semi"),
    )
    if not (dry_run or databases_to_delete.isEmpty()):
        remaining = {
            name: anti_join(df, databases_to_delete, "database")
            for name, df in tables.items()
        }
        _replace_tables_atomically(
            store, {name: df.drop("database") for name, df in remaining.items()}
        )
    return databases_to_delete


def store_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the folders of each table and export in the store at ``path``, for sharing its files.

    Folders with a null ``name`` are no longer used and may be removed by a retention policy.
    """
    store = Store(spark, path)
    used = [(name, folder) for name in store.names() for folder in store.folders(name)]
    unused = [(None, folder) for folder in store.unused_folders()]
    return create_literal_df(spark, used + unused, "name string, folder string")


def _database_name_column(table: str) -> Column:
    """Return an expression for a row's exposure database name. EDM objects use their own name."""
    if table == "platform_objects":
        return F.when(F.col("kind") == "edm", F.col("name")).otherwise(F.col("db_name"))
    return F.col("db_name")


def _delete_results(overlay: WithChanges, results_to_delete: DataFrame) -> None:
    tables = {
        name: read_table(overlay.store.spark, overlay, name) for name in _RESULT_TABLES
    }
    remaining = {
        name: anti_join(df, results_to_delete, "analysis_id")
        for name, df in tables.items()
    }
    _replace_tables_atomically(overlay.store, remaining)


def _replace_tables_atomically(store: Store, tables: Mapping[str, DataFrame]) -> None:
    with store.commit():
        run_concurrently(
            store.spark, *[partial(store.replace, *table) for table in tables.items()]
        )


def _read_workbook(
    spark: SparkSession, data_dir: Input, configuration_id: int | None
) -> DataFrame:
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    if configuration_id is None:
        return get_latest_workbook(sheet_rows)
    return sheet_rows.filter(F.col(WORKBOOK_ID) == configuration_id)
