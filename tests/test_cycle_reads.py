"""Tests that a cycle avoids redundant scans and aggregations and never uses stale totals."""

import pytest

from perilworks.plans import cycle, delivery, extraction, workbooks
from perilworks.plans.sql import render_sql_statements
from tests.support import (
    assert_same_rows,
    executed_plans,
    run_sql,
    sheet,
    collect_sorted_tuples,
)
from tests.test_reconciliation import PRODUCTS, make_home_exposure


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "9999"})


def test_import_tables_are_aggregated_once_per_launch(spark, make_tables, store):
    rows = [
        make_home_exposure("L1"),
        make_home_exposure("L1"),
        make_home_exposure(None),
        make_home_exposure("L2") | {"date_value": "202506"},
    ]
    tables = make_tables(exposures=rows, product_groups=PRODUCTS)
    steps = cycle.cycle_steps(tables, store, "202509", "Quarterly")
    steps["extraction_reconcile"]()
    with executed_plans(spark) as plans:
        comparison_df = steps["import_edm_reconcile"]()
    assert "/import_accounts-" not in "".join(plans)
    assert_same_rows(
        comparison_df, run_sql(render_sql_statements()["import_edm_reconcile"], tables)
    )

    corrected_tables = make_tables(
        exposures=[make_home_exposure("L1")], product_groups=PRODUCTS
    )
    extraction.data_extraction(spark, corrected_tables, store=store, programs=["USEQ"])
    resumed_df = cycle.cycle_steps(corrected_tables, store, "202509", "Quarterly")[
        "import_edm_reconcile"
    ]()
    assert_same_rows(
        resumed_df,
        run_sql(render_sql_statements()["import_edm_reconcile"], corrected_tables),
    )


def test_period_missing_from_stored_totals_is_still_aggregated(make_tables, store):
    rows = [
        make_home_exposure("L1"),
        make_home_exposure("L2"),
        make_home_exposure("L3") | {"date_value": "202506"},
    ]
    tables = make_tables(exposures=rows, product_groups=PRODUCTS)
    steps = cycle.cycle_steps(tables, store, "202509", "Quarterly", ["202506"])
    steps["extraction_reconcile"]()
    counts_df = steps["import_edm_reconcile"]().filter("attribute = 'location_count'")
    assert collect_sorted_tuples(counts_df, "left_value") == [(2,)]


def test_step_row_count_is_collected_during_write(spark, store):
    steps = {
        "nulls": lambda: spark.range(5).selectExpr("cast(null AS int) AS id"),
        "no_match": lambda: spark.range(5).join(
            spark.range(5).filter("id > 9").distinct(), "id"
        ),
        "no_rows": lambda: spark.range(5).limit(0),
    }
    with executed_plans(spark) as plans:
        log_df = cycle.run_steps(steps, store)
    assert "FileScan" not in "".join(plans)
    assert collect_sorted_tuples(log_df, "step_num", "row_count") == [
        (1, 5),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (delivery.export_list, 1),
        (delivery.post_processing_variables, 1),
        (workbooks.workbook_load, 6),
    ],
)
def test_per_sheet_reads_share_one_workbook_scan(spark, make_tables, job, scans):
    analysis = {"Analysis Name": "A", "Database": "DB_EQ"}
    rows = [
        *sheet(
            "Metadata", {"Key": "Current Date Value", "Value": "202509"}, {"Key": None}
        ),
        *sheet(
            "Databases",
            {"Database": "DB_EQ"},
            {"Database": "DB_EQ"},
            {"Database": None},
        ),
        *sheet("Analysis Table", analysis, analysis, {"Analysis Name": ""}, {}),
        *sheet("Groupings", {"Group_Name": "G", "Item1": "A"}, {"Group_Name": None}),
        *sheet("Products and Perils", {"Analysis Name": "G"}),
        *sheet("Portfolios", {"Portfolio": "P"}, workbook=2),
    ]
    tables = make_tables(sheet_rows=rows)
    with executed_plans(spark) as plans:
        actual = job(spark, tables).toArrow()
    assert sum(plan.count("/sheet_rows.parquet") for plan in plans) == scans
    assert_same_rows(actual, run_sql(render_sql_statements()[job.__name__], tables))
