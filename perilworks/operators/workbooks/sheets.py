"""Read workbook sheets from ``sheet_rows``, which stores each row's cells as a JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import all_of, alias_columns
from perilworks.functions.json_values import json_fields, json_value_type
from perilworks.functions.text import fold, non_empty
from perilworks.operators.workbooks import schema
from perilworks.sources.scratch import materialize

WORKBOOK_ID = "configuration_id"


def read_sheet(sheet_rows: DataFrame, sheet: str, **headers: str) -> DataFrame:
    """Read a sheet from all workbooks, extracting a string column for each ``alias=header`` pair."""
    rows = sheet_rows.filter(F.col("sheet") == sheet)
    fields = [json_fields("cells", **headers)] if headers else []
    return rows.select(WORKBOOK_ID, "row_num", "cells", *fields)


def materialize_sheets(sheet_rows: DataFrame, *sheets: str) -> DataFrame:
    """Materialize the given sheets for repeated reads.

    A workbook's sheets are stored together, so filtering on one still scans the cells of all of them.
    """
    return materialize(sheet_rows.filter(F.col("sheet").isin(*sheets)))


def last_value_where(value: Column | str, condition: Column) -> Column:
    """Return an aggregate that selects ``value`` from the last sheet row matching ``condition``."""
    return F.max_by(value, F.when(condition, F.col("row_num")))


def get_latest_workbook(sheet_rows: DataFrame) -> DataFrame:
    latest_id = sheet_rows.select(F.max(WORKBOOK_ID)).scalar()
    return sheet_rows.filter(F.col(WORKBOOK_ID) == latest_id)


def read_settings(sheet_rows: DataFrame, **keys: str) -> DataFrame:
    """Pivot ``alias=key`` Metadata settings to one row per workbook, using the last row per key."""
    entries = read_sheet(sheet_rows, schema.METADATA, key="Key", value="Value")
    aggregations = {
        name: last_value_where("value", F.col("key") == key)
        for name, key in keys.items()
    }
    return entries.groupBy(WORKBOOK_ID).agg(*alias_columns(**aggregations))


def read_base_portfolios(sheet_rows: DataFrame) -> DataFrame:
    """Read the portfolios that are import targets, excluding those created by the portfolio split."""
    rows = read_sheet(
        sheet_rows, schema.PORTFOLIOS, portname="Portfolio", base="Base Portfolio?"
    )
    return rows.filter(F.col("base") == "Y").drop("base")


def read_groupings(sheet_rows: DataFrame) -> DataFrame:
    """Read Groupings rows with ``group_name`` and an ``items`` array of non-null item cells."""
    item_columns = {header: header for header in schema.ITEM_HEADERS}
    rows = read_sheet(
        sheet_rows, schema.GROUPINGS, group_name="Group_Name", **item_columns
    )
    return rows.withColumn("items", F.array_compact(F.array(*item_columns))).drop(
        *item_columns
    )


def read_import_file_mapping(workbook: DataFrame) -> DataFrame:
    """Map each ``portname`` to its ``import_file``, omitting portfolios without one."""
    rows = read_sheet(
        workbook, schema.PORTFOLIOS, portname="Portfolio", file="Import File"
    )
    import_file = last_value_where("file", non_empty("file").isNotNull())
    return rows.groupBy("portname").agg(import_file.alias("import_file")).dropna()


def read_geocode_thresholds(workbook: DataFrame) -> DataFrame:
    """Read the expected percentage and margin per import file and geocode level, if both are numeric."""
    numeric_columns = {"expected_pct": "% of Grand Total", "margin_pct": "Threshold %"}
    string_columns = {"import_file": "Import File", "geocode_level": "Geocode Level"}
    rows = read_sheet(workbook, schema.THRESHOLDS, **string_columns, **numeric_columns)
    valid_rows = rows.filter(
        all_of(
            json_value_type("cells", h) == "number" for h in numeric_columns.values()
        )
    )
    percentages = [
        F.col(name).try_cast("double").alias(name) for name in numeric_columns
    ]
    return valid_rows.select("row_num", *string_columns, *percentages)


def read_portname_mapping(workbook: DataFrame) -> DataFrame:
    """Map each normalized ``exposure_group`` to its target ``portname``."""
    rows = read_sheet(
        workbook, schema.PORTNAMES, group="ExposureGroup", name="Portname"
    )
    portname = last_value_where("name", F.col("name").isNotNull())
    return rows.groupBy(fold("group").alias("exposure_group")).agg(
        portname.alias("portname")
    )
