"""Helpers for extracting values from string columns that contain JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column


def json_fields(json_col: ColumnOrName, **keys: str) -> Column:
    """Extract top-level values in a single parse, as string columns aliased to their keywords.

    This is a generator expression, so use it only once per ``select``.
    """
    return F.json_tuple(column(json_col), *keys.values()).alias(*keys)


def json_map(json_col: ColumnOrName, value_type: str = "string") -> Column:
    """Parse top-level values into a map. As strings, numbers and booleans use their JSON form."""
    return F.from_json(json_col, f"map<string,{value_type}>")


def json_list(json_col: ColumnOrName, key: str) -> Column:
    """Extract the string array at a top-level key, or null if there is none."""
    return F.from_json(json_col, f"`{key}` array<string>")[key]


def json_value_type(json_col: ColumnOrName, key: Column | str) -> Column:
    """Classify a top-level value as 'string', 'number', 'boolean' or 'other'; null if no value."""
    value = F.try_element_at(json_map(json_col, "variant"), F.lit(key))
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name.isin("STRING", "BOOLEAN"), F.lower(type_name))
        .when(type_name.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(type_name != "VOID", "other")
    )
