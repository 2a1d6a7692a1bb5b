from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from perilworks.functions import amounts, text, times
from perilworks.functions.json_values import json_value_type
from perilworks.functions.tolerance import Tolerance


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_fold_normalizes_case_and_trailing_spaces_but_preserves_accents(spark):
    cases = {
        "lend  ": "LEND",
        " lend": " LEND",
        "peña": "PEÑA",
        "a\t": "A\t",
        None: None,
    }
    cases["a\N{NO-BREAK SPACE}"] = "A\N{NO-BREAK SPACE}"
    assert evaluate(spark, text.fold, cases) == cases


def test_matches_fully_rejects_partial_matches(spark):
    cases = {
        "12345": True,
        "12345\n": False,
        "123456": False,
        " 12345": False,
        None: None,
    }
    assert (
        evaluate(spark, lambda value: text.matches_fully(value, "[0-9]{5}"), cases)
        == cases
    )


def test_parse_integer_accepts_only_sign_and_digits(spark):
    cases = {
        " +12\t": 12,
        "-007": -7,
        "12.5": None,
        "1e3": None,
        "": None,
        "9" * 20: None,
    }
    assert evaluate(spark, text.parse_integer, cases) == cases


def test_period_end(spark):
    cases = {"202402": date(2024, 2, 29), "202513": None, "20251": None, "soon": None}
    assert evaluate(spark, times.period_end, cases) == cases


def test_parse_iso_timestamp_requires_utc_offset(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    cases = {
        "1970-01-01T00:01:00Z": 60,
        "1970-01-01T00:00:00-01:00": 3600,
        "1970-01-01T00:01:00": None,
        "1970-13-01T00:01:00Z": None,
        "unknown": None,
    }
    assert (
        evaluate(
            spark, lambda value: F.unix_seconds(times.parse_iso_timestamp(value)), cases
        )
        == cases
    )


def test_json_value_type_distinguishes_numbers_from_numeric_strings(spark):
    cases = {
        '{"% a?": 2}': "number",
        '{"% a?": 1e-9}': "number",
        '{"% a?": "2"}': "string",
        '{"% a?": true}': "boolean",
        '{"% a?": [2]}': "other",
        '{"% a?": null}': None,
        "{}": None,
    }
    assert evaluate(spark, lambda value: json_value_type(value, "% a?"), cases) == cases


def test_array_sum_skips_nulls_and_widens_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    rows = [
        ([max_amount, None, max_amount],),
        ([max_amount, None] * 6,),
        ([None],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "entries array<decimal(18,2)>")
    actual = [row[0] for row in df.select(amounts.array_sum("entries")).collect()]
    assert actual == [2 * max_amount, 6 * max_amount, 0, 0, 0]


@pytest.mark.parametrize(
    ("data_type", "agreeing", "disagreeing"),
    [
        (
            "double",
            [
                (None, None),
                (0.0, -0.0),
                (0.5, 0.5 + 1e-12),
                (28.05, 128.05),
                (0.5, 100.504),
            ],
            [
                (None, 0.0),
                (0.0, 1e-30),
                (0.5, 0.5001),
                (1000.0, 1100.01),
                (-60.0, 60.0),
            ],
        ),
        ("string", [("a", "a"), (None, None)], [("a", "A"), ("a", "a "), ("", None)]),
        (
            "array<double>",
            [([5.0, None], [50.0, None]), ([], []), (None, None)],
            [([5.0], [5.0, None]), ([5.0], [500.0]), ([], None)],
        ),
        (
            "map<string,double>",
            [({"a": 5.0}, {"a": 50.0})],
            [({"a": None}, {"b": None}), ({"a": 5.0}, {"a": 5.0, "b": 5.0})],
        ),
        (
            "struct<a double, b string>",
            [((5.0, "x"), (6.0, "x"))],
            [((5.0, "x"), (5.0, "y"))],
        ),
    ],
)
def test_tolerance(spark, data_type, agreeing, disagreeing):
    df = spark.createDataFrame(agreeing + disagreeing, f"a {data_type}, b {data_type}")
    within_tolerance = Tolerance().agree(
        F.col("a"), F.col("b"), DataType.fromDDL(data_type)
    )
    actual = [row[0] for row in df.select(within_tolerance).collect()]
    assert actual == [True] * len(agreeing) + [False] * len(disagreeing)


def test_relative_tolerance_applies_to_large_numbers_when_decimals_is_none(spark):
    tolerance = Tolerance(relative=1e-3, decimals=None)
    pairs = [(1e9, 1e9 + 1e5), (10.0, 11.0), (0.0, 0.0), (1.0, None)]
    comparisons = [tolerance.agree(F.lit(left), F.lit(right)) for left, right in pairs]
    assert list(spark.range(1).select(comparisons).first()) == [
        True,
        False,
        True,
        False,
    ]
