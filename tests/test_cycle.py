from pathlib import Path

import pytest

from perilworks import cli
from perilworks.plans import cycle
from perilworks.plans.sql import render_sql_statements
from perilworks.sources.store import Store
from perilworks.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_failed_step_is_rolled_back_and_resume_skips_completed_steps(
    spark, tmp_path, stop
):
    started_steps = []

    def run_pipeline(should_fail: bool):
        store = Store(spark, str(tmp_path))

        def run_step(name: str):
            started_steps.append(name)
            store.replace(f"made_by_{name}", spark.range(1))
            if should_fail and name == "b":
                raise stop()
            return spark.range(3)

        return cycle.run_steps(
            {name: lambda name=name: run_step(name) for name in "abc"}, store
        )

    with pytest.raises(stop):
        run_pipeline(should_fail=True)
    store_after_failure = Store(spark, str(tmp_path))
    assert "made_by_a" in store_after_failure and "made_by_b" not in store_after_failure

    log_df = run_pipeline(should_fail=False)
    assert collect_sorted_tuples(
        log_df, "step_name", "run_num", "status", "launch", "row_count"
    ) == [
        ("a", 1, "COMPLETED", 1, 3),
        ("b", 1, "FAILED", 1, None),
        ("b", 2, "COMPLETED", 2, 3),
        ("c", 1, "COMPLETED", 2, 3),
    ]
    assert started_steps == ["a", "b", "b", "c"]


def test_cycle_step_outputs_match_reference_sql(spark, data_dir, store):
    log_df = cycle.run_cycle(spark, data_dir, store=store)
    statements = render_sql_statements()
    steps = collect_sorted_tuples(log_df, "step_num", "step_name")
    assert len(steps) == 7
    for step_num, name in steps:
        assert_same_rows(
            store.read(f"step_{step_num}_{name}"), run_sql(statements[name], data_dir)
        )


def test_cli_passes_typed_options(spark, data_dir, tmp_path):
    rules = '[{"name": "TALL", "check": "range", "columns": ["stories"], "high": 2}]'
    path_args = ["--store", str(tmp_path / "store"), "--output", str(tmp_path / "out")]
    cli.main(["exposure_quality_checks", data_dir, "--rules", rules, *path_args])
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out")), "rule_name")
    ) == {("TALL",)}
    assert "exposure_findings" in Store(spark, str(tmp_path / "store"))


def test_cli_report_reads_from_store(spark, data_dir, store, tmp_path):
    store.replace(
        "jobs", read_table(spark, data_dir, "jobs").filter("status = 'FAILED'")
    )
    cli.main(
        ["job_list", data_dir, "--store", store.root, "--output", str(tmp_path / "out")]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out")), "status")
    ) == {("FAILED",)}


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_all_jobs_are_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in job_docs] == []
