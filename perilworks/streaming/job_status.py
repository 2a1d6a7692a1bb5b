"""Streaming queries that track jobs and batches from status polls.

Each function updates its stored table from the ``inbox`` source and returns that table. Call it
again with the same store to resume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.operators.relational import join_lookup, get_last_per_key
from perilworks.operators.workflow import polls
from perilworks.operators.workflow.statuses import is_live
from perilworks.sources.store import Store
from perilworks.streaming.portions import (
    HistoryTable,
    FileStreamSource,
    UpsertTable,
    run_micro_batches,
)

TRACKING = "job_tracking"


def follow_latest_status(
    spark: SparkSession, inbox: FileStreamSource, store: Store
) -> DataFrame:
    """Maintain each job's latest status. Late polls are counted but never overwrite newer ones.

    State is one small row per job, and each micro-batch upserts only the jobs it contains.
    """
    table = UpsertTable(store, "job_status", ["job_id"])
    status_stream = polls.get_latest_statuses(inbox.read(spark, TRACKING))
    table.create(status_stream.schema)
    run_micro_batches(status_stream, inbox, store, table.name, "update", table.upsert)
    return table.read()


def follow_status_changes(
    spark: SparkSession, inbox: FileStreamSource, store: Store
) -> DataFrame:
    """Maintain the table of job status changes.

    A late poll can add or retract a change at any point after its event time. Polls are therefore
    stored in a table rather than in streaming state, and a job's changes are recomputed from its
    earliest new poll onward. The last change before that point summarizes all earlier polls.
    """
    table = _ChangeTable(store, "status_changes", ["job_id"])
    history = HistoryTable(store, "poll_history", "job_id")
    poll_stream = polls.filter_timestamped_polls(inbox.read(spark, TRACKING)).select(
        *polls.POLL_COLUMNS
    )
    table.create(StructType.fromDDL(f"{polls.CHANGE_SCHEMA}, since timestamp"))

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        new_polls_df = history.extend(df)
        since_df = new_polls_df.groupBy("job_id").agg(
            F.min("tracked_ts").alias("since")
        )
        polls_df, changes_df = history.touched_by(
            new_polls_df, table.read().drop("since")
        )
        table.upsert(
            polls.detect_status_changes_since(since_df, polls_df, changes_df),
            micro_batch_id,
        )

    run_micro_batches(
        poll_stream, inbox, store, table.name, "append", process_micro_batch
    )
    return table.read().drop("since")


def follow_hourly_counts(
    spark: SparkSession,
    inbox: FileStreamSource,
    store: Store,
    lateness: str = "365 days",
) -> DataFrame:
    """Maintain exact counts of deduplicated polls and jobs per hour and status.

    ``lateness`` is the watermark delay: polls further behind the latest event time are dropped,
    which also bounds the state. An hour appears with its first poll and is updated as more arrive.
    """
    table = UpsertTable(store, "hourly_poll_counts", ["window_start", "job_status"])
    history = HistoryTable(store, "job_hours", "window_start")
    deduped_stream = (
        polls.filter_timestamped_polls(inbox.read(spark, TRACKING))
        .select("job_id", "tracked_ts", "job_status")
        .withWatermark("tracked_ts", lateness)
        .dropDuplicates()
    )
    table.create(
        polls.aggregate_hourly_counts(
            polls.count_polls_per_job_hour(deduped_stream)
        ).schema
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        (job_hours_df,) = history.touched_by(
            history.extend(polls.count_polls_per_job_hour(df))
        )
        table.upsert(polls.aggregate_hourly_counts(job_hours_df), micro_batch_id)

    run_micro_batches(
        deduped_stream, inbox, store, table.name, "append", process_micro_batch
    )
    return table.read()


def follow_batch_progress(
    spark: SparkSession, inbox: FileStreamSource, store: Store, jobs: DataFrame
) -> DataFrame:
    """Maintain the progress of each batch with a polled job, recomputing only affected batches."""
    live_jobs_df = jobs.filter(is_live()).select("batch_id", "job_id", "status")

    def get_latest_batch_polls(tracking_df: DataFrame) -> DataFrame:
        columns = [*polls.POLL_ORDER, "job_status"]
        latest_df = get_last_per_key(
            polls.filter_timestamped_polls(tracking_df),
            ["job_id"],
            polls.POLL_ORDER,
            columns,
        )
        return latest_df.join(live_jobs_df.drop("status"), "job_id")

    table = UpsertTable(store, "batch_progress", ["batch_id"])
    history = HistoryTable(store, "batch_polls", "batch_id")
    poll_stream = inbox.read(spark, TRACKING).select(*polls.POLL_COLUMNS)
    table.create(
        polls.summarize_batch_progress(
            live_jobs_df, get_latest_batch_polls(poll_stream)
        ).schema
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        batch_polls_df, batch_jobs_df = history.touched_by(
            history.extend(get_latest_batch_polls(df)), live_jobs_df
        )
        table.upsert(
            polls.summarize_batch_progress(batch_jobs_df, batch_polls_df),
            micro_batch_id,
        )

    run_micro_batches(
        poll_stream, inbox, store, table.name, "append", process_micro_batch
    )
    return table.read()


class _ChangeTable(UpsertTable):
    """Status change table in which a micro-batch replaces a job's changes from ``since`` onward."""

    def read(self) -> DataFrame:
        versions_df = self.store.read(self.name)
        version_keys = ["job_id", "portion"]
        job_window = Window.partitionBy("job_id").orderBy(F.desc("portion"))
        valid_until = F.min("since").over(
            job_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        since_df = versions_df.groupBy(version_keys).agg(F.min("since").alias("since"))
        until_df = since_df.select(*version_keys, valid_until.alias("until"))
        changes_df = join_lookup(
            versions_df.dropna(subset="tracking_id"), until_df, version_keys, "inner"
        )
        current_df = changes_df.filter(
            F.isnull("until") | (F.col("changed_ts") < F.col("until"))
        )
        return current_df.drop("portion", "until")
