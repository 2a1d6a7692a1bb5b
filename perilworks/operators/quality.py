"""Declarative data quality rules for any table.

Rules are plain data, so a rule set can be stored in a JSON file::

    {"name": "LATITUDE_RANGE", "check": "range", "columns": ["latitude"], "low": -90, "high": 90}

Null values violate only ``not_null``. Rules that share a name are reported as one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import all_of, any_of, named_struct
from perilworks.functions.text import matches_fully, fold, is_one_of
from perilworks.operators.relational import with_match_flag


@dataclass(frozen=True)
class Rule:
    """A named data quality check on one or more columns.

    ``not_null``, ``type``, ``pattern``, ``one_of``, ``range`` and ``length`` apply to each of
    ``columns`` separately. ``increasing`` requires each column to exceed the previous one.
    ``unique`` and ``known`` treat the columns as a composite key, which must be unique or exist in
    the ``lookup`` table, respectively. ``one_of`` and ``known`` ignore case and trailing spaces.
    """

    name: str
    check: str
    columns: Sequence[str]
    low: float | None = None
    high: float | None = None
    pattern: str = ""
    values: Sequence[str] = ()
    data_type: str = ""
    lookup: str = ""

    def __post_init__(self):
        if self.check not in (*_VALUE_CHECKS, "increasing", "unique", "known"):
            raise ValueError(f"rule {self.name} has the unknown check {self.check!r}")


_VALUE_CHECKS = {
    "not_null": lambda rule, value: value.isNull(),
    "type": lambda rule, value: value.isNotNull()
    & value.try_cast(rule.data_type).isNull(),
    "pattern": lambda rule, value: ~matches_fully(value, rule.pattern),
    "one_of": lambda rule, value: ~is_one_of(value, *rule.values),
    "range": lambda rule, value: (value < F.lit(rule.low)) | (value > F.lit(rule.high)),
    "length": lambda rule, value: F.length(F.rtrim(value)) > rule.high,
}


def check_table(
    df: DataFrame,
    rules: Sequence[Rule],
    keys: Sequence[str],
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``rule_name`` and the ``bad_rows`` count for each key and violated rule.

    All rules share one scan and one aggregation, including uniqueness checks on ``keys``. Only
    uniqueness checks on other columns need a second pass.
    """
    required_cols = {*keys, *(name for rule in rules for name in rule.columns)}
    missing = sorted(required_cols - set(df.columns))
    if missing:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")

    rules_by_name: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_name.setdefault(rule.name, []).append(rule)
    flagged, violation_counts = df, {}
    for name, rule_group in rules_by_name.items():
        if all(
            rule.check == "unique" and set(rule.columns) == set(keys)
            for rule in rule_group
        ):
            rows_per_key = F.count_if(_all_not_null(keys))
            violation_counts[name] = F.when(rows_per_key > 1, rows_per_key)
            continue
        violations = []
        for rule in rule_group:
            flagged, is_violation = _build_violation_condition(
                rule, df, flagged, lookups or {}
            )
            violations.append(is_violation)
        violation_counts[name] = F.count_if(any_of(violations))
    rule_results = F.array(
        *[
            named_struct(rule_name=F.lit(name), bad_rows=n)
            for name, n in violation_counts.items()
        ]
    )
    findings = (
        flagged.groupBy(*keys)
        .agg(rule_results.alias("_rules"))
        .select(*keys, F.inline("_rules"))
    )
    return findings.filter(F.col("bad_rows") > 0)


def _build_violation_condition(
    rule: Rule, df: DataFrame, flagged: DataFrame, lookups: Mapping[str, DataFrame]
) -> tuple[DataFrame, Column]:
    """Return ``flagged`` with any helper column the rule needs, and the violation condition."""
    cols = [F.col(name) for name in rule.columns]
    if rule.check in _VALUE_CHECKS:
        return flagged, any_of(_VALUE_CHECKS[rule.check](rule, col) for col in cols)
    if rule.check == "increasing":
        return flagged, any_of(
            current <= previous for previous, current in zip(cols, cols[1:])
        )

    if rule.check == "unique":
        lookup = df.groupBy(*cols).count().filter(F.col("count") > 1)
    else:
        lookup, cols = lookups[rule.lookup], [fold(col) for col in cols]
    join_keys = {f"_probe_{index}": col for index, col in enumerate(cols)}
    flag_col = f"_found_{len(flagged.columns)}"
    flagged = with_match_flag(
        flagged.withColumns(join_keys),
        lookup.withColumns(join_keys),
        list(join_keys),
        flag_col,
    )
    is_violation = (
        F.col(flag_col)
        if rule.check == "unique"
        else ~F.col(flag_col) & _all_not_null(rule.columns)
    )
    return flagged.drop(*join_keys), is_violation


def _all_not_null(col_names: Sequence[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in col_names)
