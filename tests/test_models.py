"""Evaluate the models on held-out data."""

import json
import math
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from perilworks.plans.audit import replacement_value_model
from perilworks.plans.reports import job_duration_model
from perilworks.sources.tables import read_table
from tests.support import timestamp_at, collect_sorted_tuples


def mean_absolute_log_error(df, prediction, label_col: str) -> float:
    return df.agg(F.avg(F.abs(F.log(prediction / F.col(label_col))))).first()[0]


def test_duration_model_beats_median_baseline_and_is_deterministic(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    scored_df = job_duration_model(spark, tables_dir)
    median = (
        scored_df.filter("role = 'TRAIN'").agg(F.median("actual_minutes")).first()[0]
    )
    test_df = scored_df.filter("role = 'TEST'")
    error = mean_absolute_log_error(
        test_df, F.col("predicted_minutes"), "actual_minutes"
    )
    assert error <= 0.35 * mean_absolute_log_error(
        test_df, F.lit(median), "actual_minutes"
    )
    assert collect_sorted_tuples(
        job_duration_model(spark, tables_dir)
    ) == collect_sorted_tuples(scored_df)


def test_duration_model_training_excludes_held_out_jobs_and_invalid_durations(
    spark, make_tables
):
    rng = random.Random(7)
    base_minutes = {"quick": 5.0, "slow": 500.0}

    def make_job(
        job_id: int, profile: str | None, minutes: float | None, status="FINISHED"
    ) -> dict:
        timestamps = {
            "submitted_ts": timestamp_at(0),
            "completed_ts": None if minutes is None else timestamp_at(minutes),
        }
        config_json = json.dumps({"Analysis Profile": profile})
        return {
            "job_id": job_id,
            "batch_id": 1,
            "status": status,
            "config_data": config_json,
        } | timestamps

    profiles = {job_id: rng.choice(list(base_minutes)) for job_id in range(300)}
    jobs = [
        make_job(
            n,
            profile,
            1e6 if n % 5 == 0 else base_minutes[profile] * rng.uniform(0.9, 1.1),
        )
        for n, profile in profiles.items()
    ]
    edge_cases = [(None, None), ("unseen", -3.0), ("quick", 0.0), ("slow", 1.0, None)]
    jobs += [make_job(1001 + n, *fields) for n, fields in enumerate(edge_cases)]
    tables_dir = make_tables(jobs=jobs, cycle_steps=[{"step_id": 1, "batch_id": 1}])
    scored_rows = job_duration_model(spark, tables_dir).collect()
    assert len(scored_rows) == len(jobs)
    for row in scored_rows:
        if row.job_id in profiles:
            assert math.isclose(
                row.predicted_minutes, base_minutes[profiles[row.job_id]], rel_tol=0.05
            )
        else:
            assert row.role == "SCORE" and 4 < row.predicted_minutes < 600


def test_duration_model_is_accurate_with_high_cardinality_portfolios(
    spark, make_tables
):
    rng = random.Random(11)
    base_minutes = [rng.lognormvariate(3, 1) for _ in range(5_000)]
    jobs = []
    for job_id in range(40_000):
        portfolio = rng.randrange(len(base_minutes))
        profile = rng.randint(1, 3)
        minutes = base_minutes[portfolio] * profile * rng.uniform(0.9, 1.1)
        config_json = json.dumps(
            {"Portfolio": f"P{portfolio}", "Analysis Profile": f"M{profile}"}
        )
        row = {
            "job_id": job_id,
            "batch_id": 1,
            "status": "FINISHED",
            "config_data": config_json,
        }
        jobs.append(
            row
            | {"submitted_ts": timestamp_at(0), "completed_ts": timestamp_at(minutes)}
        )
    scored_df = job_duration_model(
        spark, make_tables(jobs=jobs, cycle_steps=[{"batch_id": 1}])
    )
    median = (
        scored_df.filter("role = 'TRAIN'").agg(F.median("actual_minutes")).first()[0]
    )
    test_df = scored_df.filter("role = 'TEST'")
    error = mean_absolute_log_error(
        test_df, F.col("predicted_minutes"), "actual_minutes"
    )
    assert error <= 0.15 * mean_absolute_log_error(
        test_df, F.lit(median), "actual_minutes"
    )


def test_value_model_beats_median_baseline(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    history_df = read_table(spark, tables_dir, "exposures").filter(
        "date_value < '202509' AND value_a > 0"
    )
    median = history_df.filter("floor_area > 0").agg(F.median("value_a")).first()[0]
    scored_df = replacement_value_model(spark, tables_dir)
    error = mean_absolute_log_error(scored_df, F.col("expected_value"), "value_a")
    assert error <= 0.30 * mean_absolute_log_error(scored_df, F.lit(median), "value_a")


def test_value_model_is_accurate_with_high_cardinality_regions(spark, make_tables):
    rng = random.Random(13)
    unit_costs = [rng.lognormvariate(5, 0.5) for _ in range(3_000)]
    rows = []
    for index in range(24_000):
        region = index % len(unit_costs)
        area = rng.uniform(500, 5_000)
        value = Decimal(int(area * unit_costs[region] * rng.uniform(0.9, 1.1)))
        row = {
            "date_value": "202506" if index < 21_000 else "202509",
            "state": f"R{region}",
        }
        rows.append(
            row | {"location_id": str(index), "floor_area": area, "value_a": value}
        )
    median = statistics.median(row["value_a"] for row in rows[:21_000])
    scored_df = replacement_value_model(spark, make_tables(exposures=rows))
    error = mean_absolute_log_error(scored_df, F.col("expected_value"), "value_a")
    assert scored_df.count() == 3_000
    assert error <= 0.15 * mean_absolute_log_error(
        scored_df, F.lit(float(median)), "value_a"
    )


def test_value_model_flags_outlier_despite_outliers_in_training_data(
    spark, make_tables
):
    def make_building(
        period: str, location_id: str, area: float, unit_cost: int, state: str = "CA"
    ) -> dict:
        row = {
            "date_value": period,
            "location_id": location_id,
            "state": state,
            "floor_area": area,
        }
        return row | {"value_a": Decimal(int(area) * unit_cost)}

    rows = [
        make_building("202506", "", 500.0 + n, 100 if n % 20 else 10_000)
        for n in range(200)
    ]
    rows += [
        make_building("202509", "typo", 600.0, 10_000),
        make_building("202509", "new", 600.0, 100, "ZZ"),
    ]
    scored_df = replacement_value_model(spark, make_tables(exposures=rows))
    assert collect_sorted_tuples(scored_df, "location_id", "is_suspect") == [
        ("new", False),
        ("typo", True),
    ]
    assert all(
        math.isclose(row.expected_value, 60_000, rel_tol=0.05)
        for row in scored_df.collect()
    )


def test_only_buildings_with_a_positive_value_and_area_are_scored(spark, make_tables):
    cases = {
        "plain": (5, 10.0),
        "huge": (5, 1e300),
        "no value": (None, 10.0),
        "negative": (-5, 10.0),
        "no area": (5, 0.0),
        "not a number": (5, math.nan),
    }
    rows = [
        {
            "date_value": period,
            "location_id": name,
            "value_a": value,
            "floor_area": area,
        }
        for period in ("202506", "202509", "202509")
        for name, (value, area) in cases.items()
    ]
    scored_rows = replacement_value_model(spark, make_tables(exposures=rows)).collect()
    assert sorted(row.location_id for row in scored_rows) == [
        "huge",
        "huge",
        "plain",
        "plain",
    ]
    assert all(0 < row.expected_value < math.inf for row in scored_rows)


def test_predictions_are_positive_with_zero_or_one_training_row(spark, make_tables):
    finished_fields = {
        "status": "FINISHED",
        "submitted_ts": timestamp_at(0),
        "completed_ts": timestamp_at(30),
    }
    for overrides in ({}, finished_fields):
        jobs = [{"job_id": 1, "batch_id": 1, "config_data": "{}"} | overrides]
        tables_dir = make_tables(jobs=jobs, cycle_steps=[{"step_id": 1, "batch_id": 1}])
        assert (
            0
            < job_duration_model(spark, tables_dir).first().predicted_minutes
            < math.inf
        )
    assert replacement_value_model(spark, make_tables()).isEmpty()
