"""Tests for the jobs that modify the stored batch, job and result tables."""

import json

import pytest
from pyspark.sql import functions as F

from perilworks.plans import batches, housekeeping, reports
from perilworks.sources.store import Store
from perilworks.sources.tables import WithChanges, read_table
from tests.support import assert_same_rows, timestamp_at, sheet, collect_sorted_tuples


def make_step(step_id: int, **overrides) -> dict:
    row = {"step_id": step_id, "batch_id": step_id, "cycle_id": 1, "runs": []}
    return row | {"cycle_status": "ACTIVE", "batch_status": "ACTIVE"} | overrides


def make_job(job_id: int, batch_id: int, status: str | None, **overrides) -> dict:
    row = {"job_id": job_id, "batch_id": batch_id, "job_configuration_id": job_id}
    return row | {"status": status, "config_data": "{}"} | overrides


def test_reconcile_derives_batch_status_from_job_statuses(spark, make_tables, store):
    cases = [
        ([], "COMPLETED"),
        (["FINISHED", "FINISHED"], "COMPLETED"),
        (["FAILED", "RUNNING"], "ACTIVE"),
        (["FINISHED", None], "ACTIVE"),
        (["CANCELLED", "CANCELLED"], "CANCELLED"),
        (["FAILED", "ERROR"], "ERROR"),
        (["FAILED", "FINISHED"], "FAILED"),
        (["CANCELLED", "FINISHED"], "ACTIVE"),
    ]
    jobs = [
        make_job(10 * b + n, b, s)
        for b, case in enumerate(cases)
        for n, s in enumerate(case[0])
    ]
    tables = make_tables(
        cycle_steps=[make_step(n) for n in range(len(cases))], jobs=jobs
    )
    expected = [(batch_id, result) for batch_id, (_, result) in enumerate(cases)]
    decisions_df = batches.batch_reconcile(spark, tables, store=store)
    assert collect_sorted_tuples(decisions_df, "batch_id", "result") == expected
    assert (
        collect_sorted_tuples(store.read("batches"), "batch_id", "batch_status")
        == expected
    )
    log_entry = store.read("batch_reconcile_log").filter("result = 'FAILED'").first()
    assert json.loads(log_entry.summary)["failed_job_ids"] == [60]


def test_failed_job_is_detected_reconciled_and_resubmitted(spark, make_tables, store):
    polls = [
        {
            "tracking_id": 1,
            "job_id": 1,
            "job_status": "FAILED",
            "tracked_ts": timestamp_at(9),
        },
        {
            "tracking_id": 2,
            "job_id": 1,
            "job_status": "QUEUED",
            "tracked_ts": timestamp_at(1),
        },
    ]
    tables = make_tables(
        cycle_steps=[make_step(1)], jobs=[make_job(1, 1, "RUNNING")], job_tracking=polls
    )

    def run(job_function):
        return job_function(spark, tables, store=Store(spark, store.root))

    assert collect_sorted_tuples(
        run(batches.monitor_active_jobs), "status", "changed"
    ) == [("FAILED", True)]
    assert collect_sorted_tuples(
        run(batches.monitor_active_jobs), "status", "changed"
    ) == [("FAILED", False)]
    assert collect_sorted_tuples(run(batches.batch_reconcile), "result") == [
        ("FAILED",)
    ]
    assert collect_sorted_tuples(
        run(batches.batch_resubmit), "action", "new_job_id"
    ) == [("RESUBMIT", 2)]
    assert collect_sorted_tuples(run(batches.batch_resubmit), "job_id", "action") == [
        (2, "SUBMIT")
    ]
    assert collect_sorted_tuples(
        run(batches.batch_reconcile), "old_status", "result"
    ) == [("ACTIVE", "ACTIVE")]
    reopened_store = Store(spark, store.root)
    assert reopened_store.read("job_status_changes").count() == 1
    assert collect_sorted_tuples(
        reopened_store.read("jobs"), "job_id", "status", "skipped", "parent_job_id"
    ) == [
        (1, "FAILED", True, None),
        (2, "INITIATED", False, 1),
    ]


def test_job_is_resubmitted_once_when_two_steps_reference_its_batch(
    spark, make_tables, store
):
    tables = make_tables(
        cycle_steps=[make_step(1), make_step(2, batch_id=1)],
        jobs=[make_job(1, 1, "FAILED")],
    )
    batches.batch_resubmit(spark, tables, store=store)
    assert collect_sorted_tuples(store.read("jobs"), "job_id", "parent_job_id") == [
        (1, None),
        (2, 1),
    ]


def test_reports_reflect_stored_changes_only_with_store_overlay(
    spark, make_tables, store
):
    poll = {
        "tracking_id": 1,
        "job_id": 1,
        "job_status": "FINISHED",
        "tracked_ts": timestamp_at(9),
    }
    tables = make_tables(
        cycle_steps=[make_step(1)],
        jobs=[make_job(1, 1, "RUNNING")],
        job_tracking=[poll],
    )
    batches.monitor_active_jobs(spark, tables, store=store)
    batches.batch_reconcile(spark, tables, store=store)

    def collect_report_rows(source) -> list[tuple]:
        return [
            *collect_sorted_tuples(
                reports.batch_report(spark, source), "recommended_action"
            ),
            *collect_sorted_tuples(
                reports.cycle_dashboard(spark, source), "active_batches", "open_jobs"
            ),
        ]

    assert collect_report_rows(tables) == [("Track Jobs",), (1, 1)]
    assert collect_report_rows(WithChanges(tables, store)) == [
        ("Proceed to Next Step",),
        (0, 0),
    ]


def test_cycle_progress_distinguishes_null_status_from_not_started(spark, make_tables):
    steps = [
        make_step(1, stage_num=1, step_num=1),
        make_step(2, stage_num=1, runs=[{"run_num": 1}]),
    ]
    progress_df = reports.cycle_progress(spark, make_tables(cycle_steps=steps))
    expected = [(0, "NOT_STARTED"), (1, None)]
    assert (
        collect_sorted_tuples(
            progress_df.filter("stage_num = 1"), "run_count", "last_status"
        )
        == expected
    )


def test_override_links_both_configurations_and_is_idempotent(
    spark, make_tables, store, tmp_path
):
    jobs = [make_job(job_id, 1, "FAILED") for job_id in range(2, 7)]
    jobs.append(make_job(1, 1, "FAILED", job_configuration_id=3, skipped=True))
    requests = [
        {"job_id": 1},
        {"job_id": 2},
        {"job_id": 2},
        {"job_id": 3, "config_data": {"Database": "B"}, "reason": "wrong database"},
        {"job_id": 4, "config_data": {}, "reason": " "},
        {"job_id": 5, "config_data": "B", "reason": "wrong database"},
        {"job_id": 6},
        {"job_id": 6, "config_data": {}, "reason": "second thoughts"},
        {"job_id": 99},
    ]
    path = tmp_path / "requests.json"
    path.write_text("\n".join(map(json.dumps, requests)))
    tables = make_tables(jobs=jobs)

    decisions_df = batches.job_override(
        spark, tables, request_file=str(path), store=store
    )
    assert collect_sorted_tuples(
        decisions_df, "job_id", "outcome", "new_job_id", "new_configuration_id"
    ) == [
        (1, "ALREADY_SKIPPED", None, None),
        (2, "RESUBMITTED", 8, None),
        (3, "OVERRIDDEN", 7, 7),
        (4, "NO_REASON", None, None),
        (5, "NO_JSON_OBJECT", None, None),
        (6, "CONFLICTING_REQUESTS", None, None),
        (99, "UNKNOWN_JOB", None, None),
    ]
    batches.job_override(spark, tables, request_file=str(path), store=store)
    affected_jobs_df = store.read("jobs").filter("job_id NOT BETWEEN 4 AND 6")
    job_columns = ["job_id", "skipped", "parent_job_id", "job_configuration_id"]
    config_columns = [
        "config_skipped",
        "parent_configuration_id",
        "override_configuration_id",
    ]
    assert collect_sorted_tuples(
        affected_jobs_df, *job_columns, *config_columns, "config_data"
    ) == [
        (1, True, None, 3, True, None, 7, "{}"),
        (2, True, None, 2, None, None, None, "{}"),
        (3, True, None, 3, True, None, 7, "{}"),
        (7, False, 3, 7, False, 3, None, '{"Database": "B"}'),
        (8, False, 2, 2, None, None, None, "{}"),
    ]


def test_skip_requires_reason_and_cascades_to_unshared_configuration(
    spark, make_tables, store
):
    jobs = [make_job(n, n, "FAILED") for n in range(1, 6)] + [
        make_job(6, 2, None, job_configuration_id=2)
    ]
    requests = [
        (1, "RESUBMIT", None),
        (1, "skip ", "not needed"),
        (2, "SKIP", "a twin runs"),
        (3, "SKIP", "\t\n"),
        (4, "CANCEL", "typo"),
        (5, "RESUBMIT", None),
    ]
    fields = ("job_id", "action", "reason")
    tables = make_tables(
        cycle_steps=[
            make_step(step_id, batch_status="FAILED") for step_id in range(1, 6)
        ],
        jobs=jobs,
        override_requests=[
            dict(zip(fields, row), request_id=n) for n, row in enumerate(requests)
        ],
    )
    outcomes = collect_sorted_tuples(
        batches.job_override(spark, tables, store=store), "job_id", "outcome"
    )
    expected = ["SKIPPED", "SKIPPED", "NO_REASON", "UNKNOWN_ACTION", "RESUBMITTED"]
    assert outcomes == list(enumerate(expected, 1))
    skipped_df = store.read("jobs").filter("skipped")
    assert collect_sorted_tuples(skipped_df, "job_id", "config_skipped") == [
        (1, True),
        (2, None),
        (5, None),
    ]
    assert collect_sorted_tuples(
        store.read("batches").filter("batch_status = 'ACTIVE'"), "batch_id"
    ) == [(5,)]


def test_rerun_deletes_only_oldest_matching_result_per_job(spark, make_tables, store):
    def make_analysis_job(job_id: int, status: str | None, analysis_name: str) -> dict:
        config_json = json.dumps({"Analysis Name": analysis_name, "Database": "DB"})
        return make_job(job_id, 1, status, config_data=config_json)

    results = [("A", "OLD"), ("A", "DB"), ("A", "DB"), ("B", "DB"), ("G", None)]
    tables = make_tables(
        cycle_steps=[
            make_step(1, batch_type="Analysis", batch_status="COMPLETED"),
            make_step(2, batch_type="Grouping", batch_status="FAILED"),
        ],
        jobs=[
            *[
                make_analysis_job(1, "FINISHED", "A"),
                make_analysis_job(2, "RUNNING", "B"),
                make_analysis_job(3, "INITIATED", "C"),
            ],
            *[
                make_analysis_job(4, None, "A"),
                make_job(5, 2, "QUEUED", config_data='{"Group_Name": "G"}'),
            ],
        ],
        analyses=[
            {"analysis_id": n, "analysis_name": name, "edm_name": database}
            for n, (name, database) in enumerate(results)
        ],
        losses=[
            {"row_id": n, "analysis_id": analysis_id}
            for n, analysis_id in enumerate([0, 1, 1, 3])
        ],
    )
    dry_run_df = housekeeping.bulk_delete_results(
        spark, tables, job_ids=[1, 2], dry_run=True
    )
    assert collect_sorted_tuples(dry_run_df) == [(1, "A", "JOB_RESULT", 2)]
    assert collect_sorted_tuples(
        housekeeping.analysis_rerun(spark, tables, store=store)
    ) == [
        (1, 1, 2, "REPLACE", 1, 2, 6, "ACTIVE"),
        (2, 1, 1, "WAIT", None, 0, None, "ACTIVE"),
        (3, 1, 0, "CREATE", None, 0, None, "ACTIVE"),
        (4, 1, 2, "REPLACE", 1, 2, 7, "ACTIVE"),
        (5, 2, 1, "WAIT", None, 0, None, "FAILED"),
    ]
    assert collect_sorted_tuples(store.read("losses"), "analysis_id") == [(0,), (3,)]
    assert collect_sorted_tuples(store.read("jobs").filter("skipped"), "job_id") == [
        (1,),
        (4,),
    ]
    assert collect_sorted_tuples(
        store.read("jobs").filter("job_id > 5"), "parent_job_id"
    ) == [(1,), (4,)]
    assert collect_sorted_tuples(store.read("batches"), "batch_status") == [
        ("ACTIVE",),
        ("FAILED",),
    ]


def test_purging_single_cycle_retains_shared_workbook(spark, make_tables, store):
    tables = make_tables(
        cycle_steps=[
            make_step(1, configuration_id=1),
            make_step(2, configuration_id=1, cycle_id=2),
        ],
        jobs=[make_job(1, 1, "RUNNING"), make_job(2, 2, "RUNNING")],
        sheet_rows=sheet("Metadata", {}),
    )
    counts_df = housekeeping.cycle_purge(spark, tables, store=store, cycle_id=1)
    assert dict(collect_sorted_tuples(counts_df, "table_name", "rows_deleted")) == {
        "cycle_steps": 1,
        "jobs": 1,
        "job_tracking": 0,
        "sheet_rows": 0,
    }
    assert collect_sorted_tuples(store.read("jobs"), "job_id") == [(2,)]


def test_batch_planning_is_idempotent_and_purge_leaves_no_orphans(
    spark, data_root, store
):
    tables = str(data_root / "sf0.01")
    plan_df = batches.batch_plan_create(spark, tables, store=store)
    new_jobs_df = store.read("jobs").exceptAll(read_table(spark, tables, "jobs"))
    batch_stats_df = new_jobs_df.groupBy("batch_id").agg(
        F.count("*"), F.min("job_id"), F.max("job_id")
    )
    non_empty_batches_df = plan_df.filter("job_count > 0")
    assert collect_sorted_tuples(batch_stats_df) == collect_sorted_tuples(
        non_empty_batches_df, "batch_id", "job_count", "first_job_id", "last_job_id"
    )
    assert store.read("job_configurations").count() == new_jobs_df.count()
    treaty_job = new_jobs_df.join(
        plan_df.filter("batch_type LIKE '%Treaties'"), "batch_id"
    ).first()
    assert {"Database", "Treaty Name", "Occurrence Limit"} <= set(
        json.loads(treaty_job.config_data)
    )

    overlay = WithChanges(tables, store)
    batch_count = (
        read_table(spark, tables, "cycle_steps").dropna(subset="batch_id").count()
    )
    batch_count += plan_df.count()
    for report in (reports.batch_overview, reports.batch_report):
        assert (
            report(spark, overlay).select("step_id").dropna().distinct().count()
            == batch_count
        )
    dashboard_df = reports.cycle_dashboard(spark, overlay)
    assert dashboard_df.agg(F.sum("batch_count")).first()[0] == batch_count
    step_keys_df = store.read("cycle_steps").select("cycle_id", "stage_num", "step_num")
    assert step_keys_df.dropna().distinct().count() == step_keys_df.count()

    job_count = store.read("jobs").count()
    assert_same_rows(batches.batch_plan_create(spark, tables, store=store), plan_df)
    assert store.read("jobs").count() == job_count

    archived_df = store.read("batches").filter("cycle_status = 'ARCHIVED'")
    assert not archived_df.join(plan_df, "batch_id").isEmpty()
    housekeeping.cycle_purge(spark, tables, store=store)
    for name in ("batches", "batch_plan", "jobs", "job_configurations"):
        assert store.read(name).join(archived_df, "batch_id", "left_semi").isEmpty()
    second_purge_df = housekeeping.cycle_purge(spark, tables, store=store)
    assert collect_sorted_tuples(second_purge_df, "rows_deleted") == [(0,)] * 4

    job_count = store.read("jobs").count()
    batches.batch_plan_create(spark, tables, store=store)
    assert store.read("jobs").count() == job_count


def test_bulk_delete_results_supports_dry_run_and_is_idempotent(
    spark, make_tables, store
):
    analysis_specs = [
        ("planned", False),
        ("A Draft", True),
        ("a draft", True),
        ("Draft run", False),
    ]
    analyses = [
        {
            "analysis_id": n,
            "analysis_name": name,
            "is_group": is_group,
            "edm_name": "DB",
        }
        for n, (name, is_group) in enumerate(analysis_specs)
    ]
    tables = make_tables(
        analyses=analyses,
        losses=[
            {"row_id": n, "analysis_id": analysis_id}
            for n, analysis_id in enumerate([0, 0, 2])
        ],
        sheet_rows=sheet(
            "Analysis Table", {"Analysis Name": "planned", "Database": "DB"}
        ),
    )
    expected = [
        (0, "planned", "WORKBOOK_ANALYSIS", 2),
        (1, "A Draft", "NAME_PATTERN", 0),
    ]
    delete = housekeeping.bulk_delete_results
    assert (
        collect_sorted_tuples(delete(spark, tables, store=store, dry_run=True))
        == expected
    )
    assert (
        collect_sorted_tuples(delete(spark, tables, by=["workbook"], dry_run=True))
        == expected[:1]
    )
    assert (
        collect_sorted_tuples(delete(spark, tables, by=["pattern"], dry_run=True))
        == expected[1:]
    )
    assert "losses" not in store
    assert collect_sorted_tuples(delete(spark, tables, store=store)) == expected
    assert collect_sorted_tuples(store.read("losses"), "analysis_id") == [(2,)]
    assert delete(spark, tables, store=store).isEmpty()
    with pytest.raises(ValueError, match="empty pattern"):
        delete(spark, tables, store=store, pattern="")


def test_database_deletion_cascades_to_locations(spark, data_dir, store):
    deleted_df = housekeeping.bulk_delete_databases(spark, data_dir, store=store)
    original_df = read_table(spark, data_dir, "edm_locations")
    assert store.read("edm_locations").columns == original_df.columns
    deleted_count = original_df.count() - store.read("edm_locations").count()
    assert deleted_count == deleted_df.agg(F.sum("locations")).first()[0] > 0
    assert housekeeping.bulk_delete_databases(spark, data_dir, store=store).isEmpty()
