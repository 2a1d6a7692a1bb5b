"""Tests that expensive cycle steps avoid unnecessary per-row work."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perilworks.operators.imports.flood import materialize_flood_exposures_with_periods
from perilworks.operators.imports.layouts import ACCOUNT, FILE_TYPES
from perilworks.operators.imports.programs import (
    PERIL_FAMILIES,
    PROGRAMS,
    get_programs_by_name,
)
from perilworks.operators.imports.tables import (
    complete_rows,
    core_rows,
    group_by_schema,
)
from perilworks.operators.relational import create_literal_df
from perilworks.operators.totals.linking import link_tables
from perilworks.operators.workbooks import checks, documents
from perilworks.plans import extraction
from perilworks.sources.import_files import ImportFiles
from perilworks.sources.tables import read_table, read_tables
from tests.support import executed_plans, get_final_plan, sheet, collect_sorted_tuples


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "999",
        }
    )


def test_extraction_prunes_unused_columns(spark, make_tables):
    tables = make_tables(exposures=[{"date_value": "202509", "other_flood_ind": "Y"}])
    with executed_plans(spark) as plans:
        manifest_df = extraction.data_extraction(spark, tables, programs=["USFL_Other"])
    (scan,) = [
        line for plan in plans for line in plan.splitlines() if "/exposures." in line
    ]
    assert "fl_limit_a" in scan and not re.search(
        "street|roof_age|eq_bucket|hu_limit_a", scan
    )
    assert collect_sorted_tuples(manifest_df, "row_count") == [(1,), (1,)]


@pytest.mark.parametrize(
    ("build", "core_only"), [(core_rows, True), (complete_rows, False)]
)
def test_materialized_flood_exposures_retain_required_columns(
    spark, make_tables, build, core_only
):
    tables = make_tables(exposures=[{"date_value": "202509", "other_flood_ind": "Y"}])
    exposures_df, lookups_df = read_tables(spark, tables, "exposures", "flood_lookups")
    flood_df, _ = materialize_flood_exposures_with_periods(exposures_df, core_only)
    materialized_columns = set(spark.read.parquet(*flood_df.inputFiles()).columns)
    for group in group_by_schema(
        [p for p in PROGRAMS if p.family not in PERIL_FAMILIES]
    ):
        for file_type in FILE_TYPES:
            plan = (
                build(exposures_df, lookups_df, group, file_type)
                ._jdf.queryExecution()
                .sparkPlan()
            )
            (scanned_columns,) = re.findall(
                r"FileScan parquet \[(.*?)\].*/exposures\.", plan.toString()
            )
            assert (
                {"date_value"}
                < set(re.findall(r"(\w+)#", scanned_columns))
                <= materialized_columns
            )


def test_write_tables_routes_rows_without_sorting_by_table_name(spark, store):
    table_keys = [
        (period, name)
        for period in ("202503", "202509")
        for name in ("CBEQ", "USEQ", "USFF")
    ]
    excluded_keys = [("202506", "USEQ"), ("202503", "USOW")]
    df = create_literal_df(
        spark, table_keys + excluded_keys, "date_value string, program string"
    )
    import_files = ImportFiles(store, ["202509", "202509", "202503"], "Quarterly")
    programs = get_programs_by_name(["CBEQ", "USEQ", "USFF"])
    with executed_plans(spark) as plans:
        written_df = import_files.write_tables(df, programs, ACCOUNT)
    assert "Sort [table_number" in "".join(plans)
    assert collect_sorted_tuples(written_df) == table_keys
    for table_key, name in import_files.names(programs, ACCOUNT).items():
        assert collect_sorted_tuples(store.read(name)) == [table_key]


def test_link_tables_sorts_by_hash_and_does_not_aggregate_constants(spark):
    key_schema = "date_value string, program string, accntnum string"
    rows = [
        ("202509", "USEQ", "a", 1),
        ("202509", "USEQ", "A ", 2),
        ("202509", "USEQ", None, 4),
    ]
    accounts_df = create_literal_df(
        spark, rows, f"{key_schema}, blanpreamt decimal(18,2)"
    )
    locations_df = create_literal_df(spark, rows, f"{key_schema}, cv4val decimal(18,2)")
    linked_df = link_tables(accounts_df, locations_df, {})
    plan = get_final_plan(linked_df)
    assert "Sort [number_hash" in plan and "sum(policy_sublimit" not in plan
    columns = (
        "pairs",
        "numbers",
        "policy_premium",
        "replacement_value",
        "policy_sublimit",
    )
    assert collect_sorted_tuples(linked_df, *columns) == [
        (5, 1, Decimal(10), Decimal(6), Decimal(0))
    ]


def test_missing_headers_are_computed_once_per_distinct_header_list(spark, make_tables):
    cells = [{"Portfolio": "a"}, {"Portfolio": "b"}, {"Database": None}, {}]
    sheet_rows_df = read_table(
        spark, make_tables(sheet_rows=sheet("Portfolios", *cells)), "sheet_rows"
    )
    profiles_df = checks.profile_sheets(sheet_rows_df)
    assert "array_except" not in get_final_plan(profiles_df).rpartition("Exchange")[2]
    assert collect_sorted_tuples(profiles_df, "row_count", "missing_headers") == [
        (4, ["Import File", "Base Portfolio?"])
    ]


def test_untyped_cells_skip_numeric_casts(spark, make_tables):
    cells = {"Treaty Number": "7", "Reinstatements": "7"}
    tables = make_tables(sheet_rows=sheet("Reinsurance Treaties", cells))
    sheet_rows_df = read_table(spark, tables, "sheet_rows")
    json_df = documents.build_documents(
        sheet_rows_df, sheet_rows_df.select("configuration_id")
    ).select(F.to_json("sheets"))
    plan = json_df._jdf.queryExecution().optimizedPlan().toString()
    assert "<=> bigint" in plan and "<=> double" in plan
    assert collect_sorted_tuples(json_df) == [
        ('{"Reinsurance Treaties":[{"Treaty Number":"7","Reinstatements":7}]}',)
    ]
