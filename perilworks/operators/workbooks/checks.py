"""Validate all workbooks in one batch. Each check reports all findings instead of failing fast.

Findings share the columns ``configuration_id``, ``sheet``, ``row_num``, ``header``, ``code`` and
``value``, where applicable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    typed_literal,
    alias_columns,
    matching_condition_names,
    fill_null,
    array_or_empty,
    named_struct,
    translate,
)
from perilworks.functions.json_values import json_value_type, json_map
from perilworks.functions.text import matches_fully
from perilworks.operators.relational import (
    join_lookup,
    get_last_per_key,
    explode_by_conditions,
    union_all,
)
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.name_rules import (
    CROSS_SHEET_RULES,
    GROUPING_RULES,
    UNIQUENESS_RULES,
    validate_names,
)
from perilworks.operators.workbooks.schema import DATABASES, GROUPINGS, METADATA, SHEETS
from perilworks.operators.workbooks.sheets import (
    WORKBOOK_ID,
    read_groupings,
    read_sheet,
)

WARNING_CODES = ("EMPTY-GROUP",)

# Sheets with dedicated checks that do not read any other sheet.
SEPARATELY_VALIDATED_SHEETS = (METADATA, GROUPINGS)

TREATY_TYPES = ("Working Excess", "Quota Share")
DATABASE_NAME_PATTERN = "(RM|RMS|TEST)_EDM_[0-9]{6}_.*"
_NUMERAL_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*"


def profile_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``missing_headers`` (absent from every row) per workbook and sheet."""
    expected_headers = {
        name: [header for header in sheet.headers if header not in schema.ITEM_HEADERS]
        for name, sheet in SHEETS.items()
        if name != METADATA
    }
    headers = array_or_empty(translate("sheet", expected_headers, "array<string>"))
    # Use a bitmask with one bit per expected header to keep the aggregation numeric.
    missing_mask = F.aggregate(
        F.array_except(headers, "present"),
        F.lit(0).cast("bigint"),
        lambda mask, header: mask
        + F.pow(2, F.array_position(headers, header)).cast("bigint"),
    )
    present_headers = array_or_empty(F.json_object_keys("cells")).alias("present")
    layouts = sheet_rows.groupBy(WORKBOOK_ID, "sheet", present_headers).count()
    sheets = layouts.groupBy(WORKBOOK_ID, "sheet").agg(
        *alias_columns(
            row_count=fill_null(F.sum("count"), 0),
            always_absent=F.bit_and(missing_mask),
        )
    )
    missing = F.filter(
        headers, lambda _, index: F.getbit("always_absent", index + 1) == 1
    )
    return sheets.select(
        WORKBOOK_ID, "sheet", "row_count", missing.alias("missing_headers")
    )


def validate_structure(sheet_rows: DataFrame, sheet_profiles: DataFrame) -> DataFrame:
    """Report missing sheets, headers and settings, and settings with an invalid type or format."""
    return union_all(
        [_validate_sheet_profiles(sheet_profiles), _validate_settings(sheet_rows)]
    )


def validate_cells(sheet_rows: DataFrame, sheet_profiles: DataFrame) -> DataFrame:
    """Report empty, duplicate, malformed and out-of-range cells in sheets with no missing headers."""
    findings = union_all(
        [_validate_values(sheet_rows), validate_names(sheet_rows, UNIQUENESS_RULES)]
    )
    return _filter_to_complete_sheets(findings, sheet_profiles, F.lit(True))


def validate_groupings(sheet_rows: DataFrame) -> DataFrame:
    """Report missing or duplicate group names, empty groups, and items not defined before use."""
    return union_all(
        [_validate_group_rows(sheet_rows), validate_names(sheet_rows, GROUPING_RULES)]
    )


def run_all_checks(
    sheet_rows: DataFrame,
    sheet_profiles: DataFrame,
    separate_rows: DataFrame | None = None,
) -> DataFrame:
    """Run every check and return the findings. All name rules are evaluated in one pass.

    ``separate_rows`` is an optional copy of the rows in ``SEPARATELY_VALIDATED_SHEETS``, which
    lets the checks on those sheets avoid a full scan.
    """
    separate_rows = sheet_rows if separate_rows is None else separate_rows
    name_findings = validate_names(
        sheet_rows, UNIQUENESS_RULES + CROSS_SHEET_RULES + GROUPING_RULES
    )
    is_duplicate = (F.col("code") == "DUPLICATE") & (F.col("sheet") != GROUPINGS)
    cell_findings = union_all(
        [
            _validate_values(sheet_rows).withColumn("needs_headers", F.lit(True)),
            name_findings.withColumn("needs_headers", is_duplicate),
        ]
    )
    return union_all(
        [
            _filter_to_complete_sheets(
                cell_findings, sheet_profiles, F.col("needs_headers")
            ).drop("needs_headers"),
            _validate_group_rows(separate_rows),
            validate_structure(separate_rows, sheet_profiles),
        ]
    )


def severity() -> Column:
    return F.when(F.col("code").isin(*WARNING_CODES), "WARNING").otherwise("ERROR")


def _validate_values(sheet_rows: DataFrame) -> DataFrame:
    """Validate cell values within each row. Only invalid cells are exploded into rows."""
    required_by_sheet = {name: sheet.filled for name, sheet in SHEETS.items()}
    required = array_or_empty(translate("sheet", required_by_sheet, "array<string>"))
    cell = F.col("cell")

    def is_numeric(header: Column) -> Column:
        return matches_fully(cell[header], _NUMERAL_PATTERN) | (
            json_value_type("cells", header) == "number"
        )

    def is_malformed(header: Column) -> Column:
        is_database = (F.col("sheet") == DATABASES) & (header == "Database")
        return (
            F.when(
                header.endswith("?"),
                ~matches_fully(cell[header], schema.YES_NO_PATTERN),
            )
            .when(header == "Type", ~cell[header].isin(*TREATY_TYPES))
            .when(is_database, ~matches_fully(cell[header], DATABASE_NAME_PATTERN))
        )

    def is_out_of_range(header: Column) -> Column:
        return ~cell[header].try_cast("double").between(0, 100) & is_numeric(header)

    percent_headers = F.filter(F.map_keys(cell), lambda header: header.contains("%"))
    has_invalid_date_range = cell["Expiration Date"] <= cell["Inception Date"]
    invalid_headers = {
        "NULL-001": F.filter(required, lambda header: cell[header].isNull()),
        "FMT-001": F.filter(F.map_keys(cell), is_malformed),
        "NOT-NUMERIC": F.filter(percent_headers, lambda header: ~is_numeric(header)),
        "RANGE-001": F.filter(percent_headers, is_out_of_range),
        "BUS-002": matching_condition_names(
            {"Expiration Date": has_invalid_date_range}
        ),
    }

    def build_findings(code: str) -> Column:
        headers = array_or_empty(invalid_headers[code])
        return F.transform(
            headers, lambda h: named_struct(header=h, code=F.lit(code), value=cell[h])
        )

    return (
        sheet_rows.filter(~F.col("sheet").isin(METADATA, GROUPINGS, schema.PAIRS))
        .withColumn("cell", json_map("cells"))
        .select(
            WORKBOOK_ID,
            "sheet",
            "row_num",
            F.inline(F.concat(*map(build_findings, invalid_headers))),
        )
    )


def _validate_group_rows(sheet_rows: DataFrame) -> DataFrame:
    violations = {
        "NULL-001": F.col("group_name").isNull(),
        "EMPTY-GROUP": F.size("items") == 0,
    }
    cell_cols = alias_columns(
        sheet=F.lit(GROUPINGS), header=F.lit("Group_Name"), value="group_name"
    )
    findings = explode_by_conditions(read_groupings(sheet_rows), "code", violations)
    return findings.select(WORKBOOK_ID, "row_num", "code", *cell_cols)


def _validate_sheet_profiles(sheet_profiles: DataFrame) -> DataFrame:
    def build_finding(code: str, sheet: Column, header: Column) -> Column:
        return named_struct(sheet=sheet, header=header, code=F.lit(code))

    is_known = F.col("sheet").isin(*SHEETS)
    header_findings = F.transform(
        "missing_headers", lambda h: build_finding("STRUCT-002", F.col("sheet"), h)
    )
    workbooks = sheet_profiles.groupBy(WORKBOOK_ID).agg(
        F.collect_list(F.when(is_known, F.col("sheet"))).alias("sheets"),
        F.flatten(F.collect_list(F.when(is_known, header_findings))).alias("lacking"),
    )
    missing_sheets = F.array_except(F.lit(list(SHEETS)), "sheets")
    sheet_findings = F.transform(
        missing_sheets, lambda name: build_finding("STRUCT-001", name, name)
    )
    return workbooks.select(WORKBOOK_ID, F.inline(F.concat(sheet_findings, "lacking")))


def _validate_settings(sheet_rows: DataFrame) -> DataFrame:
    entries = read_sheet(sheet_rows, METADATA, key="Key", value="Value").withColumns(
        {
            "key": F.when(F.col("key").isin(*schema.SETTINGS), F.col("key")).otherwise(
                ""
            ),
            "kind": json_value_type("cells", "Value"),
        }
    )
    last_entries = get_last_per_key(
        entries, [WORKBOOK_ID, "key"], ["row_num"], ["value", "kind"]
    )
    actual = F.map_from_entries(
        F.collect_list(F.struct("key", F.struct("value", "kind")))
    )
    expected = typed_literal(
        schema.SETTINGS, "map<string,struct<kind string, pattern string>>"
    )
    settings = (
        last_entries.groupBy(WORKBOOK_ID)
        .agg(actual.alias("given"))
        .select("*", F.explode(expected).alias("header", "expected"))
    )
    entry = F.col("given")[F.col("header")]
    expected_type = F.col("expected.kind")
    is_integer = (entry["kind"] == "number") & matches_fully(entry["value"], "-?[0-9]+")
    anchored_pattern = F.concat(F.lit(r"(?s)\A(?:"), "expected.pattern", F.lit(r")\z"))
    violations = {
        "STRUCT-003": entry.isNull(),
        "TYPE-002": ~F.when(expected_type == "integer", is_integer).otherwise(
            entry["kind"] == expected_type
        ),
        "FMT-001": ~F.rlike(entry["value"], anchored_pattern),
    }
    return explode_by_conditions(settings, "code", violations).select(
        WORKBOOK_ID,
        "header",
        "code",
        *alias_columns(sheet=F.lit(METADATA), value=entry["value"])
    )


def _filter_to_complete_sheets(
    findings: DataFrame, sheet_profiles: DataFrame, needs_headers: Column
) -> DataFrame:
    """Drop findings where ``needs_headers`` is true and the sheet has missing headers."""
    incomplete_sheets = sheet_profiles.filter(F.size("missing_headers") > 0).drop(
        "row_count"
    )
    joined = join_lookup(findings, incomplete_sheets, [WORKBOOK_ID, "sheet"])
    return joined.filter(~needs_headers | F.col("missing_headers").isNull()).drop(
        "missing_headers"
    )
