"""Convert sheets read as strings to the ``sheet_rows`` format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import any_of, alias_columns
from perilworks.functions.text import matches_fully
from perilworks.operators.relational import with_row_number, union_all
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.sheets import WORKBOOK_ID

_JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?"


def to_sheet_rows(sheets: Mapping[str, DataFrame], configuration_id: int) -> DataFrame:
    """Convert one workbook to ``sheet_rows``. Each sheet must have been read from a single file.

    Rows are numbered as in a spreadsheet, with the header as row 1. Empty rows are then dropped.
    """

    def serialize_sheet(name: str) -> DataFrame:
        headers = sheets[name].columns
        return sheets[name].select(
            *alias_columns(
                sheet=F.lit(name),
                place=F.monotonically_increasing_id(),
                cells=_row_to_json(name, headers),
                is_filled=any_of(_quoted_col(header).isNotNull() for header in headers),
            )
        )

    numbered = with_row_number(
        union_all(map(serialize_sheet, sheets)), "number", ["place"], within=["sheet"]
    )
    return numbered.filter(F.col("is_filled")).select(
        F.lit(configuration_id).cast("bigint").alias(WORKBOOK_ID),
        "sheet",
        (F.col("number") + 1).cast("int").alias("row_num"),
        "cells",
    )


def _quoted_col(header: str) -> Column:
    return F.col(f"`{header}`")


def _row_to_json(sheet: str, headers: Sequence[str]) -> Column:
    """Serialize a row as a JSON object, parsing numeric strings only where a number is expected."""

    def parse_cell(header: str) -> Column:
        text = _quoted_col(header)
        is_number = _expects_number(sheet, header, headers) & matches_fully(
            text, _JSON_NUMBER_PATTERN
        )
        return F.when(is_number, F.parse_json(text)).otherwise(text.cast("variant"))

    return F.to_json(
        F.map_from_arrays(F.lit(list(headers)), F.array(*map(parse_cell, headers)))
    )


def _expects_number(sheet: str, header: str, headers: Sequence[str]) -> Column:
    if (sheet, header) == (schema.METADATA, "Value") and "Key" in headers:
        numeric_keys = [
            key
            for key, setting in schema.SETTINGS.items()
            if setting["kind"] != "string"
        ]
        return _quoted_col("Key").isin(numeric_keys)
    declared_type = schema.SHEETS.get(sheet, schema.SheetSchema()).types.get(header)
    return F.lit(declared_type in ("bigint", "double"))
