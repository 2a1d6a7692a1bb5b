"""Process the status poll log, which contains late, duplicate and out-of-order rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, alias_columns
from perilworks.functions.times import HOUR, SECOND, elapsed
from perilworks.operators.relational import (
    join_lookup,
    get_last_per_key,
    range_partition_and_sort,
    union_all,
)
from perilworks.operators.workflow import statuses
from perilworks.operators.workflow.statuses import has_status

POLL_ORDER = ("tracked_ts", "tracking_id")
POLL_COLUMNS = ("job_id", *POLL_ORDER, "job_status")
CHANGE_SCHEMA = """tracking_id bigint, job_id bigint, old_status string, new_status string,
    changed_ts timestamp, seconds_in_old double"""


def filter_timestamped_polls(tracking: DataFrame) -> DataFrame:
    """Drop polls without a timestamp, since they cannot be ordered."""
    return tracking.filter(F.col("tracked_ts").isNotNull())


def parse_progress() -> Column:
    return (
        F.get_json_object("tracking_data", "$.progress")
        .try_cast("double")
        .try_cast("int")
    )


def hour_start() -> Column:
    """Truncate the poll timestamp to the hour in UTC."""
    epoch_micros = F.unix_micros("tracked_ts")
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(HOUR)))


def get_latest_polls(tracking: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return each job's latest poll with ``extra_columns`` and the timestamp of its first poll.

    ``tracking`` may be a streaming DataFrame.
    """
    poll = F.struct(*POLL_ORDER, "job_status", *extra_columns)
    return (
        filter_timestamped_polls(tracking)
        .groupBy("job_id")
        .agg(*alias_columns(poll=F.max(poll), first_tracked_ts=F.min("tracked_ts")))
        .select("job_id", "poll.*", "first_tracked_ts")
    )


def get_latest_statuses(tracking: DataFrame) -> DataFrame:
    """Return the current status and progress of each polled job."""
    is_terminal = F.col("job_status").isin(*statuses.TERMINAL).alias("is_terminal")
    return get_latest_polls(tracking, parse_progress().alias("progress")).select(
        "job_id", "job_status", *POLL_ORDER, "progress", is_terminal, "first_tracked_ts"
    )


def detect_status_changes(tracking: DataFrame) -> DataFrame:
    """Return the polls where a job's status changed, with the time spent in the previous status.

    To avoid skew, the log is range-partitioned so that a job's polls can span several tasks.
    Within each partition, consecutive polls of a job with the same status are collapsed into runs.
    From the third run on, changes are computed within the partition. Only the first two depend on
    earlier partitions, and resolving them additionally requires just each partition's last run.
    """
    partition_window = Window.partitionBy("job_id", "_slice").orderBy(*POLL_ORDER)
    job_window = Window.partitionBy("job_id").orderBy(*POLL_ORDER)
    runs = (
        range_partition_and_sort(
            filter_timestamped_polls(tracking).select(*POLL_COLUMNS),
            ["job_id", *POLL_ORDER],
        )
        .withColumn("starts_run", _differs_from_previous(partition_window))
        .filter(F.col("starts_run"))
        .withColumn("run", F.row_number().over(partition_window))
        .withColumn("next_run", F.lead("tracking_id").over(partition_window))
    )
    run_number = F.col("run")
    boundary_runs = (
        runs.filter((run_number <= 2) | F.col("next_run").isNull())
        .withColumn("is_change", (run_number > 1) | _differs_from_previous(job_window))
        .filter(F.col("is_change"))
    )
    changes = [
        _runs_to_changes(runs, partition_window).filter(run_number > 2),
        _runs_to_changes(boundary_runs, job_window).filter(run_number <= 2),
    ]
    return union_all(changes).drop("run")


def detect_status_changes_since(
    start_times: DataFrame, tracking: DataFrame, known_changes: DataFrame
) -> DataFrame:
    """Recompute each job's status changes from ``since`` on, given the earlier ``known_changes``.

    Each job also gets a placeholder row with only its id and ``since``, in case it has no changes.
    """
    recent_polls = join_lookup(tracking, start_times, ["job_id"], "inner").filter(
        "tracked_ts >= since"
    )
    prior_changes = join_lookup(known_changes, start_times, ["job_id"], "inner").filter(
        "changed_ts < since"
    )
    prior_polls = prior_changes.withColumnsRenamed(
        {"changed_ts": "tracked_ts", "new_status": "job_status"}
    )
    last_change = get_last_per_key(
        prior_polls, ["job_id"], POLL_ORDER, POLL_COLUMNS[1:]
    )
    changes = detect_status_changes(union_all([recent_polls, last_change]))
    new_changes = join_lookup(changes, start_times, ["job_id"], "inner").filter(
        "changed_ts >= since"
    )
    return union_all([new_changes, start_times])


def count_polls_per_job_hour(distinct_polls: DataFrame) -> DataFrame:
    keys = [hour_start().alias("window_start"), "job_status", "job_id"]
    return distinct_polls.groupBy(*keys).agg(F.count("*").alias("poll_count"))


def aggregate_hourly_counts(job_hour_counts: DataFrame) -> DataFrame:
    """Roll up ``count_polls_per_job_hour`` results to polls and distinct jobs per hour and status."""
    return job_hour_counts.groupBy("window_start", "job_status").agg(
        *alias_columns(
            poll_count=F.sum("poll_count"), job_count=F.count_distinct("job_id")
        )
    )


def summarize_batch_progress(live_jobs: DataFrame, batch_polls: DataFrame) -> DataFrame:
    """Count each batch's jobs by latest polled status, or by stored status if never polled."""
    job_key = ["batch_id", "job_id"]
    polled_statuses = batch_polls.select(
        *job_key, *POLL_ORDER, F.col("job_status").alias("status")
    )
    all_statuses = union_all([live_jobs.select(*job_key, "status"), polled_statuses])
    latest_statuses = get_last_per_key(
        all_statuses, job_key, POLL_ORDER, ["status", "tracked_ts"]
    )
    open_job_count = F.count_if(~has_status(*statuses.TERMINAL))
    return latest_statuses.groupBy("batch_id").agg(
        *alias_columns(
            total_jobs=F.count("*"),
            polled_jobs=F.count("tracked_ts"),
            finished_jobs=F.count_if(has_status("FINISHED")),
            failed_jobs=F.count_if(has_status(*statuses.UNSUCCESSFUL)),
            open_jobs=open_job_count,
            is_done=open_job_count == 0,
            last_poll_ts=F.max("tracked_ts"),
        )
    )


def _differs_from_previous(window: WindowSpec) -> Column:
    return ~F.lag("job_status").over(window).eqNullSafe(F.col("job_status"))


def _runs_to_changes(runs: DataFrame, window: WindowSpec) -> DataFrame:
    change_columns = alias_columns(
        old_status=F.lag("job_status").over(window),
        new_status="job_status",
        changed_ts="tracked_ts",
        seconds_in_old=elapsed(F.lag("tracked_ts").over(window), "tracked_ts", SECOND),
    )
    return runs.select("tracking_id", "job_id", *change_columns, "run")
