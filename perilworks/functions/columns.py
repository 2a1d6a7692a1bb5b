"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column(value).alias(name) for name, value in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*alias_columns(**fields))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def typed_literal(value: Any, schema: str) -> Column:
    """Build an array, map or struct literal. It is constant-folded, not evaluated per row."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def translate(
    key: ColumnOrName, mapping: Mapping[Any, Any], value_type: str = "string"
) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    lookup_map = typed_literal(dict(mapping), f"map<string,{value_type}>")
    return F.try_element_at(lookup_map, column(key).cast("string"))


def array_or_empty(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def length_of(values: ColumnOrName) -> Column:
    """Return the array length, or 0 for a null array."""
    return fill_null(F.array_size(values), 0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def collect_sorted_list(
    value: ColumnOrName, sort_key: ColumnOrName, where: Column | None = None
) -> Column:
    """Collect values into an array ordered by ``sort_key``, optionally filtered by ``where``."""
    entry = named_struct(order=sort_key, value=value)
    if where is not None:
        entry = F.when(where, entry)
    return F.sort_array(F.collect_list(entry))["value"]
