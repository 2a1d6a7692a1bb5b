import json
import math

from perilworks.functions.tolerance import Tolerance
from perilworks.operators.results.records import compare_tables
from perilworks.plans import validation
from perilworks.plans.sql import render_sql_statements
from tests.support import run_sql, sheet, collect_sorted_tuples

ANALYSES = [
    {"analysis_id": n, "app_analysis_id": f"{n}0", "settings": {"engine_type": "HD"}}
    for n in (1, 2)
]


def make_pairs_sheet(*pairs: tuple[str, str]) -> list[dict]:
    cells = [
        {"production_app_analysis_id": p, "test_app_analysis_id": t} for p, t in pairs
    ]
    return sheet("Analysis Pairs", *cells)


def losses(table: str, *records: tuple) -> list[dict]:
    fields = ("analysis_id", "perspective", "event_id", "position_value")
    return [
        dict(zip(fields, r), row_id=n, loss_table=table) for n, r in enumerate(records)
    ]


def test_event_loss_comparison_uses_latest_fetch_and_null_safe_keys(spark, make_tables):
    records = losses(
        "ELT",
        *[(1, "GR", 5, 9000.0), (1, "GR", 5, 1000.0), (2, "GR", 5, 1100.0)],
        *[(1, "GR", None, 1.0), (2, "GR", None, None), (2, "GU", 5, None)],
    )
    tables_dir = make_tables(
        sheet_rows=make_pairs_sheet(("10", "20")), analyses=ANALYSES, losses=records
    )
    diff_df = validation.compare_event_losses(spark, tables_dir)
    assert collect_sorted_tuples(
        diff_df, "perspective", "event_id", "finding", "fields"
    ) == [
        ("GR", None, "DIFFERENT", ["position_value"]),
        ("GU", 5, "EXTRA_IN_TEST", []),
    ]
    strict_diff_df = validation.compare_event_losses(
        spark, tables_dir, tolerance=Tolerance(absolute=99)
    )
    assert strict_diff_df.count() == 3


def test_extra_period_losses_are_reported_only_when_production_has_none(
    spark, make_tables
):
    records = losses("PLT", (1, "GR", 1, 5.0), (2, "GR", 2, 5.0), (2, "GU", 2, 5.0))
    tables_dir = make_tables(
        sheet_rows=make_pairs_sheet(("10", "20")), analyses=ANALYSES, losses=records
    )
    diff_df = validation.compare_period_losses(spark, tables_dir)
    assert collect_sorted_tuples(diff_df, "perspective", "finding") == [
        ("GR", "MISSING_IN_TEST"),
        ("GU", "EXTRA_IN_TEST"),
    ]


def test_event_loss_sample_is_limited_to_sample_size(spark, make_tables):
    prod_rows = [(1, "GR", event, 10.0) for event in range(6)]
    test_rows = [
        (2, "GR", 0, 11.4),
        (2, "GR", 1, 11.6),
        *[(2, "GU", event, 1.0) for event in range(6)],
    ]
    records = losses("ELT", *prod_rows, *test_rows)
    tables_dir = make_tables(
        sheet_rows=make_pairs_sheet(("10", "20")), analyses=ANALYSES, losses=records
    )
    summary_df = validation.compare_event_losses_sampled(
        spark, tables_dir, sample_size=3
    )
    assert collect_sorted_tuples(summary_df.drop("configuration_id", "pair_row")) == [
        ("GR", 3, 1, 1, 0, False),
        ("GU", 0, 0, 0, 3, False),
        ("RL", 0, 0, 0, 0, True),
    ]


def test_period_loss_sample_includes_all_records_for_sampled_events(spark, make_tables):
    records = losses(
        "PLT", *[(1, "GR", event, 10.0) for event in (1, 1, 1, 2)], (2, "GR", 1, 99.0)
    )
    for record, period in zip(records, (7, 8, 9, 7, 7)):
        record["period_id"] = period
    tables_dir = make_tables(
        sheet_rows=make_pairs_sheet(("10", "20")), analyses=ANALYSES, losses=records
    )
    summary_df = validation.compare_period_losses_sampled(
        spark, tables_dir, sample_size=1
    )
    gross_df = summary_df.filter("perspective = 'GR'")
    assert collect_sorted_tuples(
        gross_df, "sampled", "missing_count", "different_count"
    ) == [(1, 2, 1)]


def test_ep_curve_comparison_treats_null_and_empty_arrays_as_equal(spark, make_tables):
    curve = {"perspective": "GR", "ep_type": "OEP"}
    analyses = [
        analysis | {"ep_curves": [curve | {"return_periods": periods}]}
        for analysis, periods in zip(ANALYSES, (None, []))
    ]
    tables_dir = make_tables(
        sheet_rows=make_pairs_sheet(("10", "20")), analyses=analyses
    )
    assert validation.compare_ep_curves(spark, tables_dir).isEmpty()


def test_validation_continues_past_invalid_pair_file_rows(
    spark, make_tables, store, tmp_path
):
    pair_file = tmp_path / "pairs.csv"
    pair_file.write_text(
        "test_analysis_name,production_app_analysis_id,test_app_analysis_id\n"
        "fails,10,20\nskipped,10,tbd\nunknown,10,99\nitself,10,10\n"
    )
    records = losses("ELT", *[(1, "GR", event, 1.0) for event in range(30)])
    tables_dir = make_tables(analyses=ANALYSES, losses=records)
    summary_df = validation.result_validation(
        spark,
        tables_dir,
        store=store,
        perspectives=["GR"],
        sample_size=2,
        pair_file=str(pair_file),
    )
    assert collect_sorted_tuples(
        summary_df, "pair_row", "status", "settings", "gr_elt"
    ) == [
        (2, "FAIL", "PASS", "FAIL"),
        (4, "FAIL", "N/A", "ERROR"),
        (5, "PASS", "PASS", "PASS"),
    ]
    assert "gu_elt" not in summary_df.columns
    assert collect_sorted_tuples(store.read("skipped_pair_rows"), "pair_row") == [(3,)]
    assert (
        spark.read.csv(store.folders("validation_summary.csv"), header=True).count()
        == 3
    )
    (document,) = spark.read.text(store.folders("validation_failures.json")).collect()
    (endpoint,) = json.loads(document.value)["perspectives"][0]["endpoints"]
    assert (endpoint["missing_count"], endpoint["missing_sample"]) == (30, [0, 1])


def test_compares_arbitrary_tables_by_key(spark):
    schema = "key int, fetched int, note string, curve array<double>"
    prod_df = spark.createDataFrame(
        [(1, 1, "a", [5.0]), (2, 1, "a", [5.0]), (3, 1, "a", None)], schema
    )
    test_df = spark.createDataFrame(
        [(1, 1, "b", [50.0]), (2, 1, "a", [5.0]), (2, 2, "a", [])], schema
    )
    diff_df = compare_tables(prod_df, test_df, ["key"], "fetched", ignored=["note"])
    assert collect_sorted_tuples(diff_df, "key", "finding", "differences.field") == [
        (2, "DIFFERENT", ["curve"]),
        (3, "MISSING_IN_TEST", []),
    ]


def test_approx_drift_quantiles_are_within_one_percent_rank_error(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    exact_drifts = run_sql(
        render_sql_statements()["exact_loss_drifts"], tables_dir
    ).to_pylist()
    exact_drifts = {
        (row["perspective"], row["peril"]): row["drifts"] for row in exact_drifts
    }
    estimates = validation.approx_loss_drift_quantiles(spark, tables_dir).collect()
    assert {row[:2] for row in estimates} == set(exact_drifts)
    for row in estimates:
        drifts = exact_drifts[row[:2]]
        assert (row.drift_count, row.max_drift) == (len(drifts), drifts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.01) * len(drifts)))
            max_rank = min(len(drifts), math.ceil((quantile + 0.01) * len(drifts)) + 1)
            assert drifts[min_rank - 1] <= estimate <= drifts[max_rank - 1]


def test_settings_and_statistics_determine_largest_difference_and_pass_rates(
    spark, make_tables
):
    def make_analysis(analysis_id: int, settings: dict, *stats: tuple) -> dict:
        fields = ("perspective", "pure_premium", "cv", "premium")
        row = {
            "analysis_id": analysis_id,
            "app_analysis_id": f"{analysis_id}0",
            "settings": settings,
        }
        return row | {"stats": [dict(zip(fields, entry)) for entry in stats]}

    def make_settings(profile_id: int, **overrides) -> dict:
        return {
            "model_profile": {"id": profile_id, "name": "same"},
            "peril": "Wind",
        } | overrides

    analyses = [
        make_analysis(
            1, make_settings(1), ("GR", 1000.0, 0.5, 0.0), ("GU", 1000.0, 0.5, None)
        ),
        make_analysis(
            2, make_settings(2), ("GR", 1200.0, 0.6, 200.0), ("GU", 1100.004, 0.5, None)
        ),
        make_analysis(
            3,
            make_settings(3, peril="wind", event_rate_schemes=[]),
            ("GR", 1000.0, 0.5, 0.0),
        ),
    ]
    pairs = make_pairs_sheet(("10", "20"), ("10", "30"), ("10", "10"), ("10", "99"))
    tables_dir = make_tables(sheet_rows=pairs, analyses=analyses)
    assert collect_sorted_tuples(validation.compare_settings(spark, tables_dir)) == [
        (1, 3, "event_rate_schemes", None, ""),
        (1, 3, "peril", "Wind", "wind"),
    ]
    assert collect_sorted_tuples(validation.compare_statistics(spark, tables_dir)) == [
        (1, 2, "GR", 0, "cv", 0.5, 0.6, 1, 1),
        (1, 2, "GR", 0, "premium", 0.0, 200.0, 1, 1),
        (1, 2, "GR", 0, "pure_premium", 1000.0, 1200.0, 1, 1),
        (1, 3, "GU", None, "record_count", None, None, 1, 0),
    ]
    assert collect_sorted_tuples(
        validation.validation_largest_difference(spark, tables_dir)
    ) == [(1, 2, "GR", "stats", "premium", 0.0, 200.0, 200.0, None)]
    assert collect_sorted_tuples(
        validation.validation_pass_rates(spark, tables_dir)
    ) == [
        (1, "ALL", 4, 1, 3, 1, 25.0, False),
        (1, "GR", 4, 1, 3, 1, 25.0, False),
        (1, "GU", 4, 2, 2, 1, 50.0, False),
        (1, "RL", 4, 2, 2, 1, 50.0, False),
    ]
