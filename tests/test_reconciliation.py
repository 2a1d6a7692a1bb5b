from decimal import Decimal
from functools import partial
from pathlib import Path

from perilworks.operators.imports.tables import core_rows
from perilworks.operators.totals import geocoding, imported
from perilworks.plans import extraction, reconciliation, totals
from perilworks.plans.sql import render_sql_statements
from perilworks.sources.tables import read_tables
from tests.support import assert_same_rows, run_sql, sheet, collect_sorted_tuples

PRODUCTS = [{"product_group_roe": "Home", "product_group": "Homes"}]


def make_home_exposure(location_id: str | None) -> dict:
    amount_columns = ["policy_premium", "policy_limit", "eq_deductible"]
    amount_columns += [
        f"{prefix}_{c}" for prefix in ("value", "eq_limit", "eq_ded") for c in "abcd"
    ]
    return dict.fromkeys(amount_columns, Decimal(1)) | {
        "date_value": "202509",
        "location_id": location_id,
        "state": "CA",
        "eq_modeled": "Y",
        "product_group_roe": "home ",
        "main_bu": "Prop",
        "business_unit": "Prop",
    }


def test_valid_exposures_reconcile(spark, make_tables, store):
    tables_dir = make_tables(
        exposures=[make_home_exposure("L1"), make_home_exposure("L2")],
        product_groups=PRODUCTS,
    )
    comparison_df = reconciliation.extraction_reconcile(spark, tables_dir, store=store)
    assert set(collect_sorted_tuples(comparison_df, "exposure_group", "status")) == {
        ("USEQ_HOMES", "MATCH")
    }
    assert collect_sorted_tuples(store.read("extraction_reconcile_verdict")) == [
        (7, 0, True)
    ]
    for export_name in ("working_totals", "import_totals"):
        exported_df = spark.read.csv(store.folders(f"{export_name}.csv"), header=True)
        assert collect_sorted_tuples(
            exported_df, "exposure_group", "replacement_value"
        ) == [("USEQ_HOMES", "8.00")]


def test_reconciliation_uses_stored_extract_instead_of_recomputing_it(
    spark, make_tables, store
):
    extraction.data_extraction(
        spark,
        make_tables(exposures=[make_home_exposure("L1")]),
        store=store,
        programs=["USEQ"],
    )
    updated_dir = make_tables(
        exposures=[make_home_exposure("L1"), make_home_exposure("L2")],
        product_groups=PRODUCTS,
    )
    comparison_df = reconciliation.extraction_reconcile(spark, updated_dir, store=store)
    counts_df = comparison_df.filter("attribute = 'location_count'")
    assert collect_sorted_tuples(
        counts_df, "left_value", "right_value", "difference"
    ) == [(2, 1, -1)]
    assert not store.read("extraction_reconcile_verdict").first().all_matched


def test_reconciliation_supports_mixed_table_layouts(spark, data_dir, store):
    programs = ["CBEQ", "USFL_Other", "USFL_Commercial", "USFL_Excess"]
    options = {"store": store, "periods": ["202503"], "programs": programs}
    extraction.import_files_full_layout(spark, data_dir, **options)
    comparison_df = reconciliation.extraction_reconcile(spark, data_dir, store=store)
    assert_same_rows(
        comparison_df,
        run_sql(render_sql_statements()["extraction_reconcile"], data_dir),
    )


def test_counts_a_billion_account_location_pairs_without_materializing_them(
    spark, make_tables
):
    num_copies = 32_000
    tables_dir = make_tables(
        exposures=[make_home_exposure("L1")] * num_copies, product_groups=PRODUCTS
    )
    totals_df = totals.import_totals_perils(spark, tables_dir)
    expected = [(num_copies**2, 1, 4 * num_copies**2)]
    assert (
        collect_sorted_tuples(
            totals_df, "policy_count", "location_count", "replacement_value"
        )
        == expected
    )


def test_stored_and_derived_totals_match_for_duplicate_ids_with_different_attributes(
    spark, make_tables
):
    rows = [
        make_home_exposure("L1"),
        make_home_exposure("l1 ") | {"product_group_roe": "Flat"},
        make_home_exposure("L1") | {"business_unit": None},
        make_home_exposure("L2"),
        make_home_exposure(None),
    ]
    products = [
        *PRODUCTS,
        *PRODUCTS,
        {"product_group_roe": "Flat", "product_group": "Homes"},
    ]
    tables_dir = make_tables(exposures=rows, product_groups=products)
    exposures_df, lookup_df = read_tables(
        spark, tables_dir, "exposures", "product_groups"
    )
    # L1 has three locations and, because of the duplicate lookup row, three reported accounts.
    expected = [(9 + 2 + 2, 2, 4 * (9 + 2))]
    for totals_df in (
        imported.compute_peril_totals(
            partial(core_rows, exposures_df, None), lookup_df
        ),
        imported.derive_peril_totals(exposures_df, lookup_df),
    ):
        assert (
            collect_sorted_tuples(
                totals_df, "policy_count", "location_count", "replacement_value"
            )
            == expected
        )


def test_geocoding_thresholds(spark):
    summary_df = spark.createDataFrame(
        [
            ("SUB", "Coordinate", 930),
            ("SUB", "Postcode", 70),
            ("EMPTY", "Coordinate", 0),
        ],
        "portname string, description string, risk_count long",
    )
    thresholds_df = spark.createDataFrame(
        [
            (1, "USEQ", "Coordinate", 98.0, 5.0),
            (2, "USEQ", "Postcode", 4.0, 2.0),
            (3, "USEQ", "City/Town", 1.0, 5.0),
            (4, "EMPTY", "Coordinate", 50.0, 1.0),
        ],
        "row_num int, import_file string, geocode_level string, "
        "expected_pct double, margin_pct double",
    )
    import_files_df = spark.createDataFrame(
        [("SUB", "USEQ")], "portname string, import_file string"
    )
    result_df = geocoding.check_thresholds(summary_df, thresholds_df, import_files_df)
    assert collect_sorted_tuples(
        result_df, "row_num", "min_pct", "max_pct", "actual_pct", "status"
    ) == [
        (1, 93, 100, 93, "PASS"),
        (2, 2, 6, 7, "FAIL"),
        (3, 0, 6, 0, "PASS"),
    ]


def test_geocoding_reconciliation_is_empty_before_geocoding_runs(spark, make_tables):
    account = {
        "db_name": "RM_EDM_202509_Quarterly_USEQ",
        "accgrpid": 1,
        "portfolios": [{"portacctid": 1, "portname": "USEQ"}],
        "policies": [{"policyid": 1}],
    }
    rows = sheet("Portfolios", {"Portfolio": "USEQ", "Base Portfolio?": "Y"})
    tables_dir = make_tables(edm_accounts=[account], sheet_rows=rows)
    assert totals.edm_totals_perils(spark, tables_dir).count() == 1
    assert reconciliation.edm_geocoding_reconcile(spark, tables_dir).isEmpty()


def test_sub_portfolio_marked_as_base_is_reconciled_using_pre_split_data(
    spark, make_tables, store
):
    account_key = {"db_name": "RM_EDM_202509_Quarterly_USEQ", "accgrpid": 1}
    account = account_key | {
        "usertxt1": "Condo",
        "portfolios": [{"portname": "USEQ"}],
        "policies": [],
    }
    location = account_key | {
        "locnum": "L1",
        "address": {},
        "coverages": [{}],
        "details": [],
    }
    base_portfolios = [
        {"Portfolio": name, "Base Portfolio?": "Y"} for name in ("USEQ", "USEQ_Condo")
    ]
    tables_dir = make_tables(
        edm_accounts=[account],
        edm_locations=[location],
        sheet_rows=sheet("Portfolios", *base_portfolios),
    )
    reconciliation.control_totals_run(spark, tables_dir, store=store)
    details_df = store.read("edm_geocoding_reconcile_202509_Quarterly")
    assert set(collect_sorted_tuples(details_df, "portname")) == {("USEQ",)}


def test_reports_are_partitioned_by_peril_with_flood_columns_only_for_flood(
    spark, data_dir, store
):
    reconciliation.reconcile_report_wide(spark, data_dir, store=store)
    reconciliation.geocode_threshold_check(spark, data_dir, store=store)

    def read_header(report_name: str, peril: str) -> list[str]:
        (report_dir,) = store.folders(f"{report_name}.csv")
        part_file = next(Path(report_dir, f"peril={peril}").glob("part-*"))
        return part_file.read_text().splitlines()[0].split(",")

    assert "policy_sublimit_diff" in read_header("extraction_reconcile_flood", "USFL")
    assert "policy_sublimit_diff" not in read_header(
        "extraction_reconcile_non_flood", "USEQ"
    )
    assert (
        read_header("edm_geocoding_reconcile_non_flood", "USHU")[1]
        == "location_count_diff"
    )
    assert "actual_pct" in read_header("geocode_threshold_check", "USEQ")


def test_each_peril_gets_its_own_partition_even_with_long_or_unsafe_name(
    spark, make_tables, store
):
    names = ["É" * 300, "É" * 301, "EU_A", "EU_B", "../X_A", "_A", "JAPAN"]
    account = {
        "db_name": "RM_EDM_202509_Quarterly_USEQ",
        "portfolios": [{"portname": name} for name in names],
        "policies": [{}],
    }
    reconciliation.reconcile_report_wide(
        spark, make_tables(edm_accounts=[account]), store=store
    )
    exported_df = spark.read.csv(
        store.folders("import_edm_reconcile_non_flood.csv"), header=True
    )
    partitions = dict(collect_sorted_tuples(exported_df, "name", "peril"))
    assert sorted(partitions) == sorted(names) and len(set(partitions.values())) == 6
    assert (partitions["EU_A"], partitions["EU_B"], partitions["JAPAN"]) == (
        "EU",
        "EU",
        "JAPAN",
    )


def test_approximate_location_counts_are_within_tolerance(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    exact_counts = run_sql(
        render_sql_statements()["exact_location_counts"], tables_dir
    ).to_pylist()
    exact_counts = {
        (row["level"], row["db_name"], row["portname"]): row for row in exact_counts
    }
    approx_counts = totals.approx_portfolio_location_counts(spark, tables_dir).collect()
    assert {row[:3] for row in approx_counts} == set(exact_counts)
    for row in approx_counts:
        expected = exact_counts[row[:3]]
        assert row.location_rows == expected["location_rows"]
        assert abs(row.approx_locations - expected["locations"]) <= max(
            2, 0.05 * expected["locations"]
        )
