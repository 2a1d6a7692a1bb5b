from decimal import Decimal

import pytest

from perilworks.operators.quality import Rule, check_table
from perilworks.plans import audit
from tests.support import collect_sorted_tuples


def test_check_table_counts_violations_for_arbitrary_schema(spark):
    input_df = spark.createDataFrame(
        [
            (1, "a ", "7", 1, 2),
            (1, "b", "x", 2, 2),
            (2, "b", None, None, 0),
            (3, None, "9", 0, 1),
        ],
        "id int, code string, size string, low int, high int",
    )
    rules = [
        Rule("ID", "unique", ["id"]),
        Rule("CODE_REPEATED", "unique", ["code"]),
        Rule("CODE_UNKNOWN", "known", ["code"], lookup="codes"),
        Rule("SIZE", "type", ["size"], data_type="int"),
        Rule("SIZE", "not_null", ["size"]),
        Rule("ORDER", "increasing", ["low", "high"]),
    ]
    codes_df = spark.createDataFrame([("A",), ("A",), (None,)], "code string")
    assert collect_sorted_tuples(
        check_table(input_df, rules, ["id"], {"codes": codes_df})
    ) == [
        (1, "CODE_REPEATED", 1),
        (1, "CODE_UNKNOWN", 1),
        (1, "ID", 2),
        (1, "ORDER", 1),
        (1, "SIZE", 1),
        (2, "CODE_REPEATED", 1),
        (2, "CODE_UNKNOWN", 1),
        (2, "SIZE", 1),
    ]


def test_rejects_missing_column_and_unknown_check_type(spark):
    with pytest.raises(ValueError, match="zipcode"):
        check_table(spark.range(1), [Rule("ZIP", "not_null", ["zipcode"])], ["id"])
    with pytest.raises(ValueError, match="sorted"):
        Rule("ORDER", "sorted", ["id"])


def test_period_diff_compares_only_consecutive_periods(spark, make_tables):
    def make_row(period: str, location_id: str | None, **fields) -> dict:
        return {
            "date_value": period,
            "location_id": location_id,
            "value_a": Decimal(5),
        } | fields

    rows = [
        *[make_row(period, "gap") for period in ("202503", "202509")],
        make_row("202506", "same", city="Leon"),
        make_row("202509", "SAME ", city="leon "),
        make_row("202506", "edit", city="Leon"),
        make_row("202509", "edit", city="León", stories=2, value_a=None),
        make_row("202509", None),
    ]
    assert collect_sorted_tuples(
        audit.exposure_period_diff(spark, make_tables(exposures=rows))
    ) == [
        ("202506", "EDIT", "ADDED", [], 5),
        ("202506", "GAP", "DROPPED", [], -5),
        ("202506", "SAME", "ADDED", [], 5),
        ("202509", "EDIT", "CHANGED", ["city", "stories", "value_a"], -5),
        ("202509", "GAP", "ADDED", [], 5),
    ]
