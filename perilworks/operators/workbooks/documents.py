"""Build a validation summary and a typed document for each workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    case_when,
    alias_columns,
    fill_null,
    collect_sorted_list,
    translate,
)
from perilworks.functions.json_values import json_map
from perilworks.functions.text import matches_fully
from perilworks.operators.relational import union_all
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.checks import WARNING_CODES
from perilworks.operators.workbooks.sheets import WORKBOOK_ID, read_settings

VALID = "VALID"


def summarize_validation(
    sheet_rows: DataFrame, sheet_profiles: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return each workbook's period, size, finding counts and status. Warnings do not invalidate it."""
    is_warning = F.col("code").isin(*WARNING_CODES)
    error_count = F.count_if(~is_warning)
    metrics = {
        "sheet_count": F.count("row_count"),
        "row_count": fill_null(F.sum("row_count"), 0),
        "error_count": error_count,
        "warning_count": F.count_if(is_warning),
        "status": F.when(error_count == 0, VALID).otherwise("ERROR"),
    }
    combined = union_all(
        [
            sheet_profiles.select(WORKBOOK_ID, "row_count"),
            findings.select(WORKBOOK_ID, "code"),
        ]
    )
    cycles = read_settings(
        sheet_rows,
        date_value=schema.PERIOD_SETTING,
        cycle_type=schema.CYCLE_TYPE_SETTING,
    )
    summary = (
        combined.groupBy(WORKBOOK_ID)
        .agg(*alias_columns(**metrics))
        .join(cycles, WORKBOOK_ID, "left")
    )
    return summary.select(WORKBOOK_ID, "date_value", "cycle_type", *metrics)


def build_documents(sheet_rows: DataFrame, validation_summary: DataFrame) -> DataFrame:
    """Build one document per workbook with its validation summary and each sheet's rows in order.

    Cells are cast to the type declared for their header. A cell remains a string if it cannot be
    cast, or if its header or sheet is not in the schema. Only empty cells are omitted.
    """
    # Each document is built in one task anyway, so shuffle by workbook once for both aggregations.
    partitioned = sheet_rows.repartition(WORKBOOK_ID)
    rows = partitioned.groupBy(WORKBOOK_ID, "sheet").agg(
        collect_sorted_list("cells", "row_num").alias("rows")
    )
    rows_by_sheet = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("sheet", "rows")))
    )
    sheets = rows.groupBy(WORKBOOK_ID).agg(
        F.transform_values(rows_by_sheet, _cast_rows).alias("sheets")
    )
    return validation_summary.join(sheets, WORKBOOK_ID)


def _cast_rows(sheet: Column, rows: Column) -> Column:
    types_by_sheet = {
        name: sheet_schema.types for name, sheet_schema in schema.SHEETS.items()
    }
    types = translate(sheet, types_by_sheet, "map<string,string>")

    def cast_row(cells: Column) -> Column:
        non_null_cells = F.map_filter(json_map(cells), lambda _, text: text.isNotNull())
        return F.transform_values(
            non_null_cells, lambda header, text: _cast_cell(text, types[header])
        )

    return F.transform(rows, cast_row)


def _cast_cell(text: Column, declared_type: Column) -> Column:
    """Cast to a variant of the declared numeric type if possible. Dates and other values stay strings."""
    as_decimal = text.try_cast("decimal(38,18)")
    as_double = text.try_cast("double")
    as_bigint = as_decimal.try_cast("bigint")
    # Compare null-safely: a null type would not short-circuit the casts, and each failed cast
    # incurs the cost of an exception.
    cases = [
        (
            declared_type.eqNullSafe("bigint") & (as_bigint == as_decimal),
            as_bigint.cast("variant"),
        ),
        (
            declared_type.eqNullSafe("double") & matches_fully(text, "[-+.0-9eE ]+"),
            as_double.cast("variant"),
        ),
    ]
    return case_when(cases, text.cast("variant"))
