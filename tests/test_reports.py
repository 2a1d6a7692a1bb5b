"""Test reports against hand-calculated results for one small cycle."""

import json

import pytest

from perilworks.plans import reports
from tests.support import timestamp_at, collect_sorted_tuples


def make_step(step_id: int, batch_type: str, status: str, *runs: dict) -> dict:
    row = {
        "step_id": step_id,
        "cycle_id": 1,
        "cycle_status": "ACTIVE",
        "stage_num": step_id,
    }
    batch = {"batch_id": step_id, "batch_type": batch_type, "batch_status": status}
    return row | batch | {"step_num": 1, "runs": list(runs)}


def make_job(
    job_id: int, config_id: int, status: str | None, request=None, **overrides
) -> dict:
    row = {
        "job_id": job_id,
        "batch_id": config_id // 10,
        "job_configuration_id": config_id,
    }
    row |= {
        "created_ts": timestamp_at(0),
        "submitted_ts": timestamp_at(60),
        "completed_ts": timestamp_at(90),
    }
    row |= {
        "updated_ts": timestamp_at(180),
        "status": status,
        "config_data": json.dumps(request or {}),
    }
    return row | overrides


@pytest.fixture(scope="module")
def cycle(make_tables) -> str:
    request = {
        "Analysis Name": "A",
        "Analysis Profile": "p" * 31,
        "Reinsurance Treaty 1": "T",
    }
    request |= {"Reinsurance Treaty 2": "", "Reinsurance Treaty 5": "U"}
    timestamps = {
        "startedAt": "2025-09-01T10:00:00Z",
        "endedAt": "2025-09-01T12:30:00+02:00",
    }
    polls = [
        (timestamp_at(5), "QUEUED", {}),
        (timestamp_at(5), "RUNNING", timestamps | {"progress": 40}),
        (None, "X", {}),
    ]
    failed_run = {
        "run_num": 1,
        "status": "FAILED",
        "started_ts": timestamp_at(0),
        "completed_ts": timestamp_at(0.5),
    }
    return make_tables(
        cycle_steps=[
            make_step(
                1, "Analysis", "ACTIVE", {"run_num": 2, "status": "ACTIVE"}, failed_run
            ),
            make_step(2, "Grouping", "FAILED", failed_run),
            make_step(3, "Grouping Rollup", "INITIATED"),
        ],
        jobs=[
            make_job(1, 10, "FAILED", request, skipped=True),
            make_job(2, 10, "RUNNING", request, parent_job_id=1),
            make_job(3, 11, None, parent_job_id=99),
            make_job(4, 20, "FINISHED", {"Group_Name": "G", "items": ["A", "A"]}),
            make_job(5, 20, "ERROR"),
            make_job(6, 20, "FAILED"),
            make_job(
                7,
                21,
                "FINISHED",
                skipped=True,
                config_skipped=True,
                override_configuration_id=20,
            ),
        ],
        job_tracking=[
            {
                "tracking_id": tracking_id,
                "job_id": 2,
                "tracked_ts": tracked_ts,
                "job_status": status,
            }
            | {"tracking_data": json.dumps(payload)}
            for tracking_id, (tracked_ts, status, payload) in enumerate(polls)
        ],
    )


def test_job_report_derives_age_and_next_action_from_status(spark, cycle):
    assert collect_sorted_tuples(
        reports.job_report(spark, cycle, as_of=timestamp_at(300)).drop("batch_id")
    ) == [
        (1, "SKIPPED", 3.0, "RECONCILE", True, False, True, None),
        (2, "ACTIVE", 4.0, "TRACK", False, False, False, "FAILED"),
        (3, None, None, None, None, False, False, None),
        (4, "FINISHED", 0.5, "NONE", True, True, False, None),
        (5, "ERROR", 3.0, "RESUBMIT_OR_SKIP", True, False, True, None),
        (6, "FAILED", 0.5, "RESUBMIT_OR_SKIP", True, False, True, None),
        (7, "SKIPPED", 3.0, "RECONCILE", True, False, False, None),
    ]


def test_job_config_report_counts_only_non_skipped_jobs(spark, cycle):
    assert collect_sorted_tuples(reports.job_config_report(spark, cycle)) == [
        (10, 1, 1, 0, 0, 0, 0, 0, 1, "UNFULFILLED", 0.0),
        (11, 1, 1, 0, 0, 0, 0, 0, 0, "UNFULFILLED", 0.0),
        (20, 2, 3, 0, 1, 1, 0, 1, 0, "FULFILLED", 33.33),
        (21, 2, 0, 0, 0, 0, 0, 0, 0, "SKIPPED", 0.0),
    ]
    active_configs_df = reports.job_config_list(spark, cycle, batch_id=2, skipped=False)
    assert collect_sorted_tuples(active_configs_df, "job_configuration_id") == [(20,)]


def test_polls_only_non_terminal_jobs_in_active_batches(spark, cycle):
    assert collect_sorted_tuples(reports.jobs_to_poll(spark, cycle), "job_id") == [(2,)]


def test_batch_overview_counts_skipped_and_unfinished_and_includes_empty_batches(
    spark, cycle
):
    count_cols = [
        "active_configs",
        "skipped_configs",
        "all_jobs",
        "skipped_jobs",
        "unfinished_jobs",
    ]
    assert collect_sorted_tuples(
        reports.batch_overview(spark, cycle), "batch_id", *count_cols
    ) == [
        (1, 2, 0, 3, 1, 2),
        (2, 1, 1, 4, 1, 2),
        (3, 0, 0, 0, 0, 0),
    ]


def test_analysis_summary_uses_request_and_latest_poll(spark, cycle):
    assert collect_sorted_tuples(reports.analysis_run_summary(spark, cycle)) == [
        (2, 1, "A", "N/A", "N/A", "p" * 30 + "...", "T, U", "RUNNING", 40, 30.0),
        (3, 1, "N/A", "N/A", "N/A", "N/A", "None", "N/A", 0, None),
    ]


def test_grouping_summary_counts_by_outcome(spark, cycle):
    assert collect_sorted_tuples(reports.grouping_summary(spark, cycle)) == [
        (1, 3, 1, 1, 1, 2, ["N/A"])
    ]


def test_status_counts_include_null_skipped_and_unstarted(spark, cycle):
    counts = {
        row[1:3]: row[3] for row in reports.cycle_status_counts(spark, cycle).collect()
    }
    assert (
        counts["JOB", None]
        == counts["STEP", "NOT_STARTED"]
        == counts["STEP", "ACTIVE"]
        == 1
    )
    assert (counts["JOB", "SKIPPED"], sum(counts.values())) == (2, 3 + 3 + 7)


def test_step_history_breaks_ties_by_stage_desc_and_sorts_unstarted_runs_last(
    spark, cycle
):
    history_df = reports.step_history(spark, cycle)
    actual = collect_sorted_tuples(
        history_df, "recency", "stage_num", "run_num", "duration_seconds"
    )
    assert actual == [(1, 2, 1, 30.0), (2, 1, 1, 30.0), (3, 1, 2, None)]
