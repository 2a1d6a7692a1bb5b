"""Test that streaming matches batch results across arrival orders, micro-batches and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from perilworks.operators.workflow import polls
from perilworks.sources import files
from perilworks.sources.store import Store
from perilworks.sources.tables import read_table
from perilworks.streaming import job_status, portions, working_totals
from perilworks.streaming.portions import FileStreamSource
from tests.support import SMALL_PARTITION_SETTINGS, timestamp_at, collect_sorted_tuples


def make_poll(
    tracking_id: int, job_id: int, minutes: float | None, status: str
) -> dict:
    tracked_ts = None if minutes is None else timestamp_at(minutes)
    return {
        "tracking_id": tracking_id,
        "job_id": job_id,
        "tracked_ts": tracked_ts,
        "job_status": status,
    }


@pytest.fixture
def arrive(spark, make_tables, tmp_path):
    """Return a helper that appends one input file and runs a streaming job as if newly launched."""

    def append_and_run(job, rows: list[dict], *args, table: str = "job_tracking"):
        input_dir = str(tmp_path / "inbox")
        read_table(spark, make_tables(**{table: rows}), table).write.mode(
            "append"
        ).parquet(input_dir)
        return job(
            spark,
            FileStreamSource(input_dir, 1),
            Store(spark, str(tmp_path / "store")),
            *args
        )

    return append_and_run


def test_status_changes_match_sequential_scan_per_job(spark, make_tables, configure):
    configure(
        {
            **SMALL_PARTITION_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(5)
    rows = [
        make_poll(
            n, rng.choice([1, 1, 2, n]), rng.randrange(300) * 10, rng.choice("AAB")
        )
        for n in range(900)
    ]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (row["job_id"], row["tracked_ts"], row["tracking_id"])
    )
    for _, job_polls in groupby(sorted_rows, lambda row: row["job_id"]):
        status = changed_ts = None
        for row in job_polls:
            if row["job_status"] != status:
                seconds = (
                    changed_ts and (row["tracked_ts"] - changed_ts).total_seconds()
                )
                expected.append((row["tracking_id"], status, seconds))
                status = row["job_status"]
                changed_ts = row["tracked_ts"]
    tracking_df = read_table(spark, make_tables(job_tracking=rows), "job_tracking")
    actual = collect_sorted_tuples(
        polls.detect_status_changes(tracking_df),
        "tracking_id",
        "old_status",
        "seconds_in_old",
    )
    assert actual == sorted(expected)


def test_late_poll_is_processed_without_overwriting_latest_status(arrive):
    job = job_status.follow_latest_status
    assert arrive(job, []).isEmpty()
    arrive(job, [make_poll(1, 7, 50, "RUNNING"), make_poll(2, 7, 50, "FINISHED")])
    status_df = arrive(
        job, [make_poll(3, 7, 5, "QUEUED"), make_poll(4, 8, None, "QUEUED")]
    )
    assert collect_sorted_tuples(status_df, "job_id", "job_status", "is_terminal") == [
        (7, "FINISHED", True)
    ]
    assert status_df.filter(F.col("first_tracked_ts") == timestamp_at(5)).count() == 1


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, make_tables, store, tmp_path
):
    source = FileStreamSource(str(tmp_path / "inbox"), interval="100 milliseconds")

    def append_poll(row: dict) -> None:
        df = read_table(spark, make_tables(job_tracking=[row]), "job_tracking")
        df.write.mode("append").parquet(source.folder)

    append_poll(make_poll(1, 7, 0, "QUEUED"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job_status.follow_latest_status, spark, source, store)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_poll(make_poll(2, 7, 1, "FINISHED"))
            # The first call may return early if a file listing started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "job_status") == [("FINISHED",)]


def test_late_polls_insert_and_retract_status_changes_across_compaction(
    arrive, monkeypatch
):
    monkeypatch.setattr(portions, "MAX_PARTS", 1)
    job = job_status.follow_status_changes
    arrive(
        job,
        [
            make_poll(1, 7, 0, "QUEUED"),
            make_poll(2, 7, 200, "RUNNING"),
            make_poll(3, 8, 0, "QUEUED"),
        ],
    )
    arrive(job, [make_poll(4, 7, 100, "RUNNING")])
    changes_df = arrive(job, [make_poll(5, 7, 50, "FAILED")])
    assert collect_sorted_tuples(
        changes_df, "tracking_id", "old_status", "new_status", "seconds_in_old"
    ) == [
        (1, None, "QUEUED", None),
        (3, None, "QUEUED", None),
        (4, "FAILED", "RUNNING", 3000),
        (5, "QUEUED", "FAILED", 3000),
    ]


def test_hourly_counts_drop_duplicates_and_polls_older_than_watermark(arrive):
    job = job_status.follow_hourly_counts
    arrive(
        job,
        [make_poll(1, 7, 600, "RUNNING"), make_poll(2, 7, 600, "RUNNING")],
        "2 hours",
    )
    on_time_polls = [
        make_poll(3, 7, 600, "RUNNING"),
        make_poll(4, 7, 659, "RUNNING"),
        make_poll(5, 8, 601, "RUNNING"),
    ]
    late_polls = [make_poll(6, 9, 540, "QUEUED"), make_poll(7, 9, 10, "PENDING")]
    counts_df = arrive(job, on_time_polls + late_polls, "2 hours")
    assert collect_sorted_tuples(
        counts_df, "job_status", "poll_count", "job_count"
    ) == [
        ("QUEUED", 1, 1),
        ("RUNNING", 3, 2),
    ]


def test_batch_progress_falls_back_to_stored_status(spark, make_tables, arrive):
    job_states = [
        (1, "RUNNING", None),
        (1, "FAILED", False),
        (1, "RUNNING", True),
        (2, None, None),
    ]
    rows = [
        {"job_id": job_id, "batch_id": batch_id, "status": status, "skipped": skipped}
        for job_id, (batch_id, status, skipped) in enumerate(job_states)
    ]
    jobs_df = read_table(spark, make_tables(jobs=rows), "jobs")
    job = job_status.follow_batch_progress
    initial_df = arrive(
        job, [make_poll(1, 0, 1, "QUEUED"), make_poll(2, 2, 9, "QUEUED")], jobs_df
    )
    assert collect_sorted_tuples(initial_df.drop("last_poll_ts")) == [
        (1, 2, 1, 0, 1, 1, False)
    ]
    updated_df = arrive(
        job, [make_poll(3, 0, 5, "FINISHED"), make_poll(4, 99, 5, "FINISHED")], jobs_df
    )
    assert collect_sorted_tuples(updated_df.drop("last_poll_ts")) == [
        (1, 2, 1, 1, 1, 0, True)
    ]


def test_crash_between_store_and_checkpoint_commits_does_not_double_count(
    spark, arrive, monkeypatch
):
    products_df = spark.createDataFrame(
        [], "product_group_roe string, product_group string"
    )
    rows = [{"date_value": "202509", "eq_modeled": "y", "policy_premium": Decimal(5)}]
    job = working_totals.follow_working_totals
    original_create_text = files.create_text

    def fail_after_commit(spark, path, text):
        original_create_text(spark, path, text)
        if "last_portion" in text:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_after_commit)
        arrive(job, rows, products_df, table="exposures")
    totals_df = arrive(job, rows, products_df, table="exposures")
    assert collect_sorted_tuples(totals_df) == [
        ("202509", "eq", "UNMATCHED", 2, 10, None)
    ]
