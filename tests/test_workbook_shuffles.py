"""Test that workbook loading minimizes shuffles and handles malformed rows and skewed names."""

import json
import re

from pyspark.sql import functions as F

from perilworks.operators.workbooks import documents, name_rules
from perilworks.sources.tables import read_table
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    get_final_plan,
    sheet,
    collect_sorted_tuples,
)

RULES = (
    name_rules.UNIQUENESS_RULES
    + name_rules.CROSS_SHEET_RULES
    + name_rules.GROUPING_RULES
)


def test_name_validation_does_not_shuffle_sheet_or_header_columns(
    spark, data_dir, configure, capsys
):
    configure(SMALL_PARTITION_SETTINGS)
    name_rules.validate_names(read_table(spark, data_dir, "sheet_rows"), RULES).explain(
        "formatted"
    )
    exchange_inputs = "".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "place#" in exchange_inputs and not re.search(
        "sheet#|header#", exchange_inputs
    )


def test_build_documents_shuffles_cells_once(spark, data_dir):
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    plan = get_final_plan(
        documents.build_documents(
            sheet_rows_df, sheet_rows_df.select("configuration_id").limit(1)
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_name_validation_uses_skew_join_for_hot_key(spark, configure):
    configure(SMALL_PARTITION_SETTINGS)
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "1L AS configuration_id",
        "'Portfolios' AS sheet",
        "int(id) AS row_num",
        "to_json(map('Portfolio', string(id), 'Database', 'unknown')) AS cells",
    )
    assert "skew=true" in get_final_plan(name_rules.validate_names(skewed_df, RULES))


def test_name_validation_handles_null_duplicate_and_malformed_rows(spark, make_tables):
    product_peril = {"Peril": 'E"Q', "Product Group": ""}
    product_rows = sheet(
        "Products and Perils",
        product_peril,
        product_peril,
        {"Peril": 'E"Q'},
        {"Peril": 'E"Q'},
    )
    blank_rows = sheet(
        "Portfolios", *[{"Portfolio": name} for name in ("", "", None, None)]
    )
    # Synthetic corrupt records: truncated, empty and null JSON.
    corrupt_rows = [
        blank_rows[0] | {"row_num": 9, "cells": text} for text in ('{"Portf', "", None)
    ]
    rows = [
        *product_rows,
        *blank_rows,
        blank_rows[1],
        *corrupt_rows,
        *sheet(
            "Groupings",
            {"Group_Name": "G", "Item50": "G"},
            {"Item1": "G"},
            workbook=None,
        ),
        sheet("Databases", {"Database": "D"})[0] | {"row_num": None},
    ]
    sheet_rows_df = read_table(spark, make_tables(sheet_rows=rows), "sheet_rows")
    findings_df = name_rules.validate_names(sheet_rows_df, RULES)
    assert findings_df.columns == [
        "configuration_id",
        "sheet",
        "row_num",
        "header",
        "code",
        "value",
    ]
    assert collect_sorted_tuples(findings_df) == [
        (None, "Groupings", 2, "Item50", "REF-003", "G"),
        (1, "Databases", None, "Database", "BUS-001", "D"),
        (1, "Portfolios", 3, "Portfolio", "DUPLICATE", ""),
        (1, "Portfolios", 3, "Portfolio", "DUPLICATE", ""),
        (1, "Products and Perils", 3, "Peril", "BUS-005", 'E"Q'),
    ]


def test_build_documents_preserves_null_and_duplicate_rows_in_order(spark, make_tables):
    first, second, third = sheet("Notes", {"Text": ""}, {"Text": None}, {"Text": "c"})
    rows = [third, second, first, third, first | {"row_num": None, "cells": None}]
    rows += sheet("Notes", {"Text": "stray"}, workbook=None)
    sheet_rows_df = read_table(spark, make_tables(sheet_rows=rows), "sheet_rows")
    documents_df = documents.build_documents(
        sheet_rows_df, sheet_rows_df.select("configuration_id").distinct()
    )
    ((sheets_json,),) = collect_sorted_tuples(documents_df.select(F.to_json("sheets")))
    assert json.loads(sheets_json) == {
        "Notes": [None, {"Text": ""}, {}, {"Text": "c"}, {"Text": "c"}]
    }
