import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from perilworks.plans import delivery, groups, workbooks
from tests.support import assert_same_rows, sheet, collect_sorted_tuples


def make_group(name: str | None, *items: str | None) -> dict:
    return {"Group_Name": name} | {
        f"Item{n}": item for n, item in enumerate(items, start=1)
    }


def save_sheets(rows: list[dict], folder: Path) -> str:
    """Write a workbook's rows to one CSV file per sheet, mimicking a spreadsheet export."""
    folder.mkdir()
    for sheet_name in {row["sheet"] for row in rows}:
        sheet_rows = sorted(
            (row for row in rows if row["sheet"] == sheet_name),
            key=lambda row: row["row_num"],
        )
        records = [json.loads(row["cells"]) for row in sheet_rows]
        path = folder / f"{sheet_name.replace('<->', '-')}.csv"
        with path.open("w", newline="", encoding="utf-8-sig") as file:
            writer = csv.DictWriter(
                file, list(dict.fromkeys(h for r in records for h in r))
            )
            writer.writeheader()
            writer.writerows([*records, {}])
    return str(folder)


@pytest.fixture(scope="module")
def valid_rows(spark, data_root) -> list[dict]:
    tables_dir = data_root / "sf0.01"
    valid_workbook = (
        workbooks.workbook_load(spark, str(tables_dir))
        .filter("status = 'VALID'")
        .first()
    )
    filters = [("configuration_id", "=", valid_workbook.configuration_id)]
    return pq.read_table(tables_dir / "sheet_rows.parquet", filters=filters).to_pylist()


def test_validation_errors_are_isolated_per_workbook(
    spark, make_tables, valid_rows, store
):
    error_cases = [
        ("Databases", "Store in Data Bridge?", "y", "FMT-001"),
        ("Reinsurance Treaties", "Currency", None, "NULL-001"),
        ("Reinsurance Treaties", "% Share", "half", "NOT-NUMERIC"),
        ("Reinsurance Treaties", "% Share", True, "NOT-NUMERIC"),
        ("Reinsurance Treaties", "% Share", "100.5", "RANGE-001"),
        ("Reinsurance Treaties", "Expiration Date", "1999-01-01", "BUS-002"),
        ("Analysis Table", "Analysis Profile", "none such", "REF-004"),
        ("Groupings", "Item50", "none such", "REF-003"),
    ]
    rows = list(valid_rows)
    for config_id, (sheet_name, header, value, _) in enumerate(error_cases):
        target_row = next(row for row in valid_rows if row["sheet"] == sheet_name)
        invalid_row = target_row | {
            "cells": json.dumps(json.loads(target_row["cells"]) | {header: value})
        }
        rows += [
            (invalid_row if r is target_row else r) | {"configuration_id": config_id}
            for r in valid_rows
        ]
    status_df = workbooks.workbook_load(
        spark, make_tables(sheet_rows=rows), store=store
    )
    errors_df = store.read("workbook_findings").filter("severity = 'ERROR'")
    assert collect_sorted_tuples(errors_df, "configuration_id", "code") == list(
        enumerate(case[3] for case in error_cases)
    )
    assert status_df.filter("status = 'VALID'").count() == 1


def test_add_workbook_ingests_only_valid_workbooks(
    spark, make_tables, valid_rows, store, tmp_path
):
    def ingest_and_get_errors(rows: list[dict], folder_name: str) -> list[tuple]:
        folder = save_sheets(rows, tmp_path / folder_name)
        findings_df = workbooks.add_workbook(
            spark, make_tables(), sheet_folder=folder, store=store
        )
        return collect_sorted_tuples(
            findings_df.filter("severity = 'ERROR'"), "sheet", "code"
        )

    def normalize_rows(rows) -> list[tuple]:
        sorted_rows = sorted(rows, key=lambda row: (row["sheet"], row["row_num"]))
        return [(row["sheet"], json.loads(row["cells"])) for row in sorted_rows]

    incomplete_rows = [row for row in valid_rows if row["sheet"] != "Metadata"]
    assert ingest_and_get_errors(incomplete_rows, "first") == [
        ("Metadata", "STRUCT-001")
    ]
    assert "sheet_rows" not in store
    complete_rows = [row for row in valid_rows if row["sheet"] != "Analysis Pairs"]
    assert ingest_and_get_errors(complete_rows, "second") == []
    assert normalize_rows(store.read("sheet_rows").collect()) == normalize_rows(
        complete_rows
    )


def test_reload_overwrites_typed_document(spark, make_tables, store):
    def load_treaties(occurrence_limit) -> list:
        rows = sheet(
            "Reinsurance Treaties",
            {"Occurrence Limit": occurrence_limit, "Type": "Quota Share"},
        )
        workbooks.workbook_load(spark, make_tables(sheet_rows=rows), store=store)
        (document,) = spark.read.text(store.folders("workbooks.json")).collect()
        assert json.loads(document.value)["status"] == "ERROR"
        return json.loads(document.value)["sheets"]["Reinsurance Treaties"]

    assert load_treaties("500") == [{"Type": "Quota Share", "Occurrence Limit": 500}]
    assert load_treaties("much") == [
        {"Type": "Quota Share", "Occurrence Limit": "much"}
    ]


def test_large_workbook_serializes_all_sheets_and_cells_to_one_document(
    spark, make_tables, store
):
    databases = [{"Database": f"DB{i}"} for i in range(12_000)]
    treaty = {
        "Occurrence Limit": 2500000.0,
        "Attachment Point": 1000.5,
        "Premium": "7",
        "Note": 3,
    }
    rows = [
        *sheet("Databases", *databases),
        *sheet("Reinsurance Treaties", treaty | {"Tags": None}),
        *sheet("Analysis Pairs", {"test_app_analysis_id": "tbd"}),
        *sheet("Scratch", {"Done": True}),
    ]
    workbooks.workbook_load(spark, make_tables(sheet_rows=rows), store=store)
    (document,) = spark.read.text(store.folders("workbooks.json")).collect()
    expected_treaty = {
        "Occurrence Limit": 2500000,
        "Attachment Point": "1000.5",
        "Premium": 7.0,
        "Note": "3",
    }
    assert json.loads(document.value)["sheets"] == {
        "Databases": databases,
        "Reinsurance Treaties": [expected_treaty],
        "Analysis Pairs": [{"test_app_analysis_id": "tbd"}],
        "Scratch": [{"Done": "true"}],
    }


def test_duplicate_metadata_keys_use_last_row(spark, make_tables):
    settings = [
        ("Hazard Version", "23"),
        ("Hazard Version", True),
        ("DLM Model Version", 23.0),
    ]
    rows = sheet("Metadata", *[{"Key": key, "Value": value} for key, value in settings])
    findings_df = workbooks.workbook_structure_checks(
        spark, make_tables(sheet_rows=rows)
    )
    assert collect_sorted_tuples(
        findings_df.filter("code NOT LIKE 'STRUCT%'"), "subject", "code"
    ) == [
        ("DLM Model Version", "TYPE-002"),
        ("Hazard Version", "FMT-001"),
        ("Hazard Version", "TYPE-002"),
    ]


def test_group_items_are_sorted_by_item_number_and_exclude_nulls(spark, make_tables):
    rows = sheet(
        "Groupings",
        {"Item10": "G", "Item2": 7, "Item3": None, "Group_Name": "G"},
        make_group("E"),
    )
    classified_df = groups.group_classification(spark, make_tables(sheet_rows=rows))
    assert collect_sorted_tuples(classified_df, "items", "group_items", "kind") == [
        (["7", "G"], 1, "ROLLUP")
    ]


def test_cyclic_group_traversal_terminates_and_finds_all_leaves(spark, make_tables):
    rows = sheet(
        "Groupings",
        make_group("top", "a"),
        make_group("a", "b", "x"),
        make_group("b", "a", "y", "x"),
    )
    rows += sheet("Groupings", make_group("y", "elsewhere"), workbook=2)
    leaves_df = groups.group_leaf_analyses(spark, make_tables(sheet_rows=rows))
    first_workbook_df = leaves_df.filter("configuration_id = 1")
    assert collect_sorted_tuples(
        first_workbook_df, "group_name", "leaf", "depth", "is_circular"
    ) == [
        ("a", "x", 1, True),
        ("a", "y", 2, True),
        ("b", "x", 1, True),
        ("b", "y", 1, True),
        ("top", "x", 2, False),
        ("top", "y", 3, False),
    ]


def test_publish_blocks_dates_with_running_downstream_work_and_is_idempotent(
    spark, make_tables, store
):
    downstream_statuses = [
        ("03/31/2025", "FINISHED"),
        ("06/30/2025", "RUNNING"),
        ("12/31/2024", "RUNNING"),
    ]
    platform_objects = [
        {
            "object_id": n,
            "kind": "post_variable",
            "name": "old",
            "details": json.dumps(details),
        }
        for n, details in enumerate(
            {"inforceDate": d, "status": s} for d, s in downstream_statuses
        )
    ]
    rows = sheet(
        "Metadata", {"Key": "Current Date Value", "Value": "202503"}, workbook=0
    )
    rows += sheet(
        "Metadata", {"Key": "Current Date Value", "Value": "202506"}, workbook=1
    )
    tables_dir = make_tables(sheet_rows=rows, platform_objects=platform_objects)
    first_run_df = delivery.post_processing_publish(spark, tables_dir, store=store)
    assert collect_sorted_tuples(
        first_run_df.groupBy("inforce_date", "outcome").count()
    ) == [
        ("03/31/2025", "WRITTEN", 3),
        ("06/30/2025", "BLOCKED", 1),
        ("12/31/2024", "UNTOUCHED", 1),
    ]
    assert collect_sorted_tuples(store.read("blocking_variables"), "inforce_date") == [
        ("06/30/2025",)
    ]
    assert_same_rows(
        delivery.post_processing_publish(spark, tables_dir, store=store), first_run_df
    )
