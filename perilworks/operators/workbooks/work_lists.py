"""Derive the treaties to create, results to export and jobs to run from a workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, translate
from perilworks.functions.json_values import json_fields, json_value_type, json_map
from perilworks.functions.text import non_empty, parse_integer
from perilworks.operators.relational import (
    join_lookup,
    get_last_per_key,
    with_row_number,
    union_all,
)
from perilworks.operators.workbooks import groups, schema
from perilworks.operators.workbooks.sheets import (
    WORKBOOK_ID,
    materialize_sheets,
    last_value_where,
    read_sheet,
    read_settings,
)
from perilworks.operators.workflow import batch_types

# Batch types that have one job per database, base portfolio or analysis.
_BATCH_TYPES_BY_SHEET = {
    schema.DATABASES: [batch_types.DATABASE_CREATION, batch_types.DATABASE_UPGRADE],
    schema.PORTFOLIOS: [
        batch_types.EXTRACTION,
        batch_types.PORTFOLIO_CREATION,
        batch_types.MRI_IMPORT,
        batch_types.GEOCODING,
        batch_types.PORTFOLIO_MAPPING,
    ],
    schema.ANALYSES: [batch_types.ANALYSIS],
}


def get_treaty_database_pairs(sheet_rows: DataFrame) -> DataFrame:
    """Return the distinct treaty/database pairs used by analyses, with each treaty's sheet row."""
    treaty_columns = {
        f"treaty_{index}": header for index, header in enumerate(schema.TREATY_HEADERS)
    }
    usage_counts = (
        read_sheet(sheet_rows, schema.ANALYSES, db_name="Database", **treaty_columns)
        .withColumn(
            "treaty_name", F.explode(F.array_distinct(F.array(*treaty_columns)))
        )
        .filter((F.col("db_name") != "") & (F.col("treaty_name") != ""))
        .groupBy(WORKBOOK_ID, "treaty_name", "db_name")
        .agg(F.count("*").alias("analysis_count"))
    )
    treaties = read_sheet(sheet_rows, schema.TREATIES, treaty_name="Treaty Name")
    treaties = get_last_per_key(
        treaties, [WORKBOOK_ID, "treaty_name"], ["row_num"], ["cells"]
    )
    pairs = join_lookup(
        usage_counts, treaties, [WORKBOOK_ID, "treaty_name"], "inner"
    ).select(
        "*",
        json_fields("cells", treaty_type="Type", occurrence_limit="Occurrence Limit"),
    )
    is_number = json_value_type("cells", "Occurrence Limit") == "number"
    limit = F.when(is_number, parse_integer("occurrence_limit"))
    return pairs.withColumn("occurrence_limit", limit)


def get_export_entries(sheet_rows: DataFrame) -> DataFrame:
    """Return each workbook's exports with sort keys ``section`` (analyses first) and ``row_num``."""
    entries = groups.get_result_names(sheet_rows).filter(F.col("name") != "")
    is_group = F.bool_or("is_group")
    database = last_value_where("db_name", non_empty("db_name").isNotNull())
    attributes_by_name = entries.groupBy(WORKBOOK_ID, "name").agg(
        *alias_columns(is_group=is_group, edm_name=F.when(~is_group, database))
    )
    with_sort_keys = entries.select(
        WORKBOOK_ID, "name", "row_num", F.col("is_group").cast("int").alias("section")
    )
    enriched = join_lookup(with_sort_keys, attributes_by_name, [WORKBOOK_ID, "name"])
    return join_lookup(
        enriched,
        read_settings(sheet_rows, rdm_name=schema.EXPORT_SETTING),
        [WORKBOOK_ID],
    )


def build_export_list(sheet_rows: DataFrame) -> DataFrame:
    """Number each workbook's export entries. The first is the seed, whose job creates the database."""
    materialized = materialize_sheets(
        sheet_rows, schema.METADATA, schema.ANALYSES, schema.GROUPINGS
    )
    entries = get_export_entries(materialized)
    numbered = with_row_number(
        entries, "position", ["section", "row_num"], within=[WORKBOOK_ID]
    )
    position = F.col("position").cast("int")
    is_seed = (position == 1).alias("is_seed")
    return numbered.select(
        WORKBOOK_ID, position, "name", is_seed, "is_group", "edm_name", "rdm_name"
    )


def plan_jobs(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per job required by a workbook, with ``batch_type`` and ``config_data``.

    Job order within a batch is defined by ``section``, ``row_num`` and ``config_data``.
    """
    planners = (
        _plan_sheet_row_jobs,
        _plan_treaty_jobs,
        _plan_grouping_jobs,
        _plan_export_jobs,
    )
    jobs = union_all(planner(sheet_rows) for planner in planners)
    return jobs.fillna({"section": 0, "row_num": 0})


def _plan_sheet_row_jobs(sheet_rows: DataFrame) -> DataFrame:
    batch_type = F.explode(translate("sheet", _BATCH_TYPES_BY_SHEET, "array<string>"))
    return (
        sheet_rows.filter(F.col("sheet").isin(*_BATCH_TYPES_BY_SHEET))
        .select("*", json_fields("cells", base="Base Portfolio?"))
        .filter((F.col("sheet") != schema.PORTFOLIOS) | (F.col("base") == "Y"))
        .select(
            WORKBOOK_ID,
            "row_num",
            *alias_columns(batch_type=batch_type, config_data="cells"),
        )
    )


def _plan_treaty_jobs(sheet_rows: DataFrame) -> DataFrame:
    payload = _cells_json_with_entry("Database", "db_name")
    job_columns = alias_columns(
        batch_type=F.lit(batch_types.TREATY_CREATION), config_data=payload
    )
    return get_treaty_database_pairs(sheet_rows).select(WORKBOOK_ID, *job_columns)


def _plan_grouping_jobs(sheet_rows: DataFrame) -> DataFrame:
    batch_type_by_kind = {
        groups.ANALYSIS_ONLY: batch_types.GROUPING,
        groups.ROLLUP: batch_types.ROLLUP,
    }
    job_columns = alias_columns(
        batch_type=translate("kind", batch_type_by_kind),
        config_data=_cells_json_with_entry("items", "items"),
    )
    return groups.classify_groups(sheet_rows).select(
        WORKBOOK_ID, "row_num", *job_columns
    )


def _plan_export_jobs(sheet_rows: DataFrame) -> DataFrame:
    payload = F.struct(
        "rdm_name", F.array("name").alias("analysis_names"), "is_group", "edm_name"
    )
    job_columns = alias_columns(
        batch_type=F.lit(batch_types.EXPORT), config_data=F.to_json(payload)
    )
    return get_export_entries(sheet_rows).select(
        WORKBOOK_ID, "section", "row_num", *job_columns
    )


def _cells_json_with_entry(key: str, value_column: str) -> Column:
    """Return the row's cells as JSON with ``key`` added or replaced, preserving other values' types."""
    other_cells = F.map_filter(
        json_map("cells", "variant"), lambda header, _: header != key
    )
    entry = F.create_map(F.lit(key), F.col(value_column).cast("variant"))
    return F.to_json(F.map_concat(other_cells, entry))
