"""Uniqueness and referential integrity rules for names in a workbook.

Rules are declarative. ``validate_names`` checks any number of them with one aggregation and one join.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    all_of,
    any_of,
    is_true,
    alias_columns,
    translate,
)
from perilworks.functions.json_values import json_map
from perilworks.operators.relational import join_lookup, explode_by_conditions
from perilworks.operators.workbooks.schema import (
    ANALYSES,
    DATABASES,
    GROUPINGS,
    ITEM_HEADERS,
    PLATFORM_LISTS,
    PORTFOLIOS,
    PORTNAMES,
    PRODUCTS,
    SHEETS,
    THRESHOLDS,
    TREATIES,
    TREATY_HEADERS,
)
from perilworks.operators.workbooks.sheets import WORKBOOK_ID

# Virtual columns derived from two cells of a row, and the header displayed in their findings.
_BASE_DATABASE = "(database of a base portfolio)"
_PERIL_AND_PRODUCT = "(peril and product group)"
_DISPLAY_HEADERS = {_PERIL_AND_PRODUCT: "Peril"}

# A (sheet name, header) pair.
SheetColumn = tuple[str, str]


@dataclass(frozen=True)
class UniqueRule:
    """Require unique names in a column. Every occurrence after the first is a violation."""

    sheet: str
    header: str
    code: str = "DUPLICATE"

    @property
    def checked(self) -> Sequence[SheetColumn]:
        return [(self.sheet, self.header)]

    @property
    def sources(self) -> Sequence[SheetColumn]:
        return self.checked

    def is_broken(self, first_row: Mapping[SheetColumn, Column]) -> Column:
        return first_row[self.sheet, self.header] < F.col("row_num")


@dataclass(frozen=True)
class ReferenceRule:
    """Require names under ``headers`` to exist in ``defined_in`` or an earlier row of ``earlier_in``."""

    code: str
    sheet: str
    headers: Sequence[str]
    defined_in: Sequence[SheetColumn]
    earlier_in: Sequence[SheetColumn] = ()

    @property
    def checked(self) -> Sequence[SheetColumn]:
        return [(self.sheet, header) for header in self.headers]

    @property
    def sources(self) -> Sequence[SheetColumn]:
        return [*self.defined_in, *self.earlier_in]

    def is_broken(self, first_row: Mapping[SheetColumn, Column]) -> Column:
        undefined = [first_row[column].isNull() for column in self.defined_in]
        not_defined_earlier = [
            ~is_true(first_row[column] < F.col("row_num")) for column in self.earlier_in
        ]
        return all_of(undefined + not_defined_earlier)


_ANALYSIS_NAMES = (ANALYSES, "Analysis Name")
_GROUP_NAMES = (GROUPINGS, "Group_Name")
_PORTFOLIO_NAMES = (PORTFOLIOS, "Portfolio")

UNIQUENESS_RULES = (
    UniqueRule(DATABASES, "Database"),
    UniqueRule(*_PORTFOLIO_NAMES),
    UniqueRule(*_ANALYSIS_NAMES),
    UniqueRule(TREATIES, "Treaty Name"),
    UniqueRule(TREATIES, "Treaty Number"),
    *[
        UniqueRule(sheet, h)
        for sheet in (PORTNAMES, PLATFORM_LISTS)
        for h in SHEETS[sheet].headers
    ],
)
CROSS_SHEET_RULES = (
    ReferenceRule("REF-001", PORTFOLIOS, ["Database"], [(DATABASES, "Database")]),
    ReferenceRule("REF-001", ANALYSES, ["Database"], [(DATABASES, "Database")]),
    ReferenceRule("REF-001", ANALYSES, ["Portfolio"], [_PORTFOLIO_NAMES]),
    ReferenceRule(
        "REF-001", THRESHOLDS, ["Import File"], [(PORTFOLIOS, "Import File")]
    ),
    ReferenceRule(
        "REF-004", ANALYSES, ["Analysis Profile"], [(PLATFORM_LISTS, "Model Profiles")]
    ),
    ReferenceRule(
        "REF-005", ANALYSES, ["Output Profile"], [(PLATFORM_LISTS, "Output Profiles")]
    ),
    ReferenceRule(
        "REF-006", ANALYSES, ["Event Rate"], [(PLATFORM_LISTS, "Event Rate Schemes")]
    ),
    ReferenceRule("REF-007", ANALYSES, TREATY_HEADERS, [(TREATIES, "Treaty Name")]),
    ReferenceRule(
        "REF-PRODUCT", PRODUCTS, ["Analysis Name"], [_ANALYSIS_NAMES, _GROUP_NAMES]
    ),
    ReferenceRule("BUS-001", DATABASES, ["Database"], [(PORTFOLIOS, _BASE_DATABASE)]),
    UniqueRule(PRODUCTS, _PERIL_AND_PRODUCT, "BUS-005"),
)
GROUPING_RULES = (
    UniqueRule(*_GROUP_NAMES),
    ReferenceRule(
        "REF-003",
        GROUPINGS,
        ITEM_HEADERS,
        [_PORTFOLIO_NAMES, _ANALYSIS_NAMES],
        [_GROUP_NAMES],
    ),
)


def validate_names(
    sheet_rows: DataFrame, rules: Sequence[UniqueRule | ReferenceRule]
) -> DataFrame:
    """Return findings for cells that violate uniqueness or reference rules.

    One aggregation indexes the first row of each name per workbook and source column. After a
    single join to that index, each rule is evaluated as a row-level predicate.
    """
    source_ids = _index_sheet_columns(
        column for rule in rules for column in rule.sources
    )
    checked_ids = _index_sheet_columns(
        column for rule in rules for column in rule.checked
    )
    first_row_aggs = [
        F.min(F.when(F.col("place") == column_id, F.col("row_num"))).alias(
            f"first_row_{column_id}"
        )
        for column_id in source_ids.values()
    ]
    name_index = (
        _extract_names(sheet_rows, source_ids)
        .groupBy(WORKBOOK_ID, "name")
        .agg(*first_row_aggs)
    )
    joined = join_lookup(
        _extract_names(sheet_rows, checked_ids), name_index, [WORKBOOK_ID, "name"]
    )

    first_row = {
        column: F.col(f"first_row_{column_id}")
        for column, column_id in source_ids.items()
    }
    violations: dict[str, list[Column]] = {}
    for rule in rules:
        applies = F.col("place").isin([checked_ids[column] for column in rule.checked])
        violations.setdefault(rule.code, []).append(applies & rule.is_broken(first_row))
    findings = explode_by_conditions(
        joined, "code", {code: any_of(exprs) for code, exprs in violations.items()}
    )
    sheet = translate(
        "place", {column_id: sheet for (sheet, _), column_id in checked_ids.items()}
    )
    header = translate(
        "place", {column_id: header for (_, header), column_id in checked_ids.items()}
    )
    labeled_findings = findings.withColumns({"sheet": sheet, "header": header})
    output_cols = alias_columns(
        header=_display_header(), code="code", value=F.coalesce("value", "name")
    )
    return labeled_findings.select(WORKBOOK_ID, "sheet", "row_num", *output_cols)


def _index_sheet_columns(columns: Iterable[SheetColumn]) -> dict[SheetColumn, int]:
    return {
        column: column_id for column_id, column in enumerate(dict.fromkeys(columns))
    }


def _display_header() -> Column:
    return F.coalesce(translate("header", _DISPLAY_HEADERS), "header")


def _extract_names(
    sheet_rows: DataFrame, column_ids: Mapping[SheetColumn, int]
) -> DataFrame:
    """Return one row per non-null cell with its column ID (``place``) and the ``name`` to compare.

    To keep the shuffle small, the only other string is the display ``value``, which is set only
    when the name is a composite key.
    """
    columns_by_sheet: dict[str, list[dict]] = {}
    for (sheet, header), column_id in column_ids.items():
        columns_by_sheet.setdefault(sheet, []).append(
            {"header": header, "place": column_id}
        )
    sheet_columns = translate(
        "sheet", columns_by_sheet, "array<struct<header string, place int>>"
    )
    rows = sheet_rows.filter(F.col("sheet").isin(*columns_by_sheet)).withColumn(
        "cell", json_map("cells")
    )
    cells = rows.select("*", F.inline(sheet_columns))
    cell, header = F.col("cell"), F.col("header")
    peril = cell["Peril"]
    product = cell["Product Group"]
    composite_key = F.when(
        peril.isNotNull() & product.isNotNull(), F.to_json(F.array(peril, product))
    )
    name = (
        F.when(
            header == _BASE_DATABASE,
            F.when(cell["Base Portfolio?"] == "Y", cell["Database"]),
        )
        .when(header == _PERIL_AND_PRODUCT, composite_key)
        .otherwise(cell[header])
    )
    text_cols = alias_columns(
        name=name, value=F.when(header.isin(*_DISPLAY_HEADERS), cell[_display_header()])
    )
    return cells.select(WORKBOOK_ID, "row_num", "place", *text_cols).dropna(
        subset="name"
    )
