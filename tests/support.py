"""Helpers for building small test tables and comparing results with reference SQL."""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from perilworks.sources.schemas import SCHEMAS

# These settings make Spark plan a few thousand rows as it would plan billions, and split a
# skewed partition only where that needs no extra shuffle.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n.*Exchange SinglePartition"
)


def sheet(name: str, *rows: dict, workbook: int = 1) -> list[dict]:
    """Build ``sheet_rows`` records, numbered from 2 because row 1 is the spreadsheet header."""
    return [
        {
            "configuration_id": workbook,
            "sheet": name,
            "row_num": row_num,
            "cells": json.dumps(cells),
        }
        for row_num, cells in enumerate(rows, start=2)
    ]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    sorted_df = selected_df.coalesce(1).sortWithinPartitions(*selected_df.columns)
    return [tuple(row) for row in sorted_df.collect()]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check(name)`` concurrently for every selected test that uses the requesting fixture.

    Query planning is single-threaded, so running several jobs at once saves most of the runtime.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return _get_executed_plan(df).split("\n+- == Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the final physical plan of every action in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(index)
            for index in range(max(0, executions.size() - 200), executions.size())
        ]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    plans = []
    yield plans
    for execution in get_recent_executions():
        if execution.executionId() > last_execution_id:
            plans.append(
                execution.physicalPlanDescription().split("\n+- == Initial Plan ==")[0]
            )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, Python UDF or single-partition sort."""
    assert not UNSCALABLE_PLAN_PATTERN.findall(_get_executed_plan(df))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra, missing = (
        sorted(c.elements(), key=_row_sort_key)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(map(_is_close, extra, missing)), (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
