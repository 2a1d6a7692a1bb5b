"""Mapping from import file headers to platform fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.operators.platform.inventory import get_objects_by_kind
from perilworks.operators.relational import create_literal_df


def apply_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename mapped columns, matching case-insensitively, and lowercase all other column names."""
    destinations = {
        source.upper(): destination for source, destination in mapping.items()
    }
    names = [destinations.get(header.upper(), header.lower()) for header in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"the mapping gives two columns the same name: {', '.join(names)}"
        )
    return df.toDF(*names)


def get_platform_mapping(platform_objects: DataFrame) -> DataFrame:
    """Return the mapping stored on the platform, with ``position`` giving the entry order."""
    entries = get_objects_by_kind(
        platform_objects, "field_mapping", file="file", destination="destination"
    )
    return entries.select(
        "file", *alias_columns(position="object_id", source="name"), "destination"
    )


def extend_mapping(
    mapping: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Append identity entries for each file's unmapped headers, matching case-insensitively."""
    header_rows = [
        (file, position, header)
        for file, names in headers.items()
        for position, header in enumerate(dict.fromkeys(map(str.upper, names)))
    ]
    schema = "file string, position int, source string"
    candidates = create_literal_df(mapping.sparkSession, header_rows, schema)
    mapped = mapping.select("file", F.upper("source").alias("source"))
    unmapped = candidates.join(mapped, ["file", "source"], "left_anti")
    entries = mapping.withColumn("added", F.lit(False)).unionByName(
        unmapped.withColumns({"destination": F.col("source"), "added": F.lit(True)})
    )
    # Each window partition is bounded by the file's column count.
    position = F.row_number().over(
        Window.partitionBy("file").orderBy("added", "position")
    )
    return entries.select(
        "file", position.alias("position"), "source", "destination", "added"
    )
