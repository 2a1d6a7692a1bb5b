"""Build the variables that trigger downstream post-processing of a cycle's results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    ColumnOrName,
    is_true,
    alias_columns,
    fill_null,
    named_struct,
    collect_sorted_list,
)
from perilworks.functions.times import period_end
from perilworks.operators.platform.inventory import get_objects_by_kind
from perilworks.operators.relational import join_lookup, with_match_flag, union_all
from perilworks.operators.workbooks import schema
from perilworks.operators.workbooks.sheets import (
    WORKBOOK_ID,
    materialize_sheets,
    read_sheet,
    read_settings,
)

INFORCE_DATE_COLUMN = "inforce_date"


def build_variables(sheet_rows: DataFrame, platform_objects: DataFrame) -> DataFrame:
    """Build variable name/value rows for each workbook with a valid period."""
    sheet_rows = materialize_sheets(
        sheet_rows, schema.METADATA, schema.PRODUCTS, schema.DATABASES
    )
    workbooks = read_settings(
        sheet_rows,
        period=schema.PERIOD_SETTING,
        rdm_name=schema.EXPORT_SETTING,
        version=schema.MODEL_VERSION_SETTING,
    )
    inforce_date = F.date_format(period_end("period"), "MM/dd/yyyy")
    workbooks = workbooks.withColumn(INFORCE_DATE_COLUMN, inforce_date).dropna(
        subset=INFORCE_DATE_COLUMN
    )

    products = (
        read_sheet(sheet_rows, schema.PRODUCTS)
        .groupBy(WORKBOOK_ID)
        .agg(
            F.array_join(collect_sorted_list("cells", "row_num"), ",").alias("products")
        )
    )
    has_version = F.col("version").isNotNull() & ~is_true(
        F.col("version").try_cast("double") == 0
    )
    workbook_variables = F.array(
        _variable_struct(F.lit("current_date_value"), "period"),
        _variable_struct(F.lit("DB_USAP"), "rdm_name"),
        _variable_struct(
            F.lit("products_and_perils"),
            F.format_string("[%s]", fill_null("products", "")),
        ),
        F.when(
            has_version,
            _variable_struct(
                F.lit("model_version"), F.concat(F.lit("RM v"), "version")
            ),
        ),
    )
    per_workbook = workbooks.join(products, WORKBOOK_ID, "left").select(
        WORKBOOK_ID, INFORCE_DATE_COLUMN, F.inline(F.array_compact(workbook_variables))
    )

    physical_names = (
        get_objects_by_kind(platform_objects, "edm", physical="databaseName")
        .groupBy("name")
        .agg(F.min_by("physical", "object_id").alias("physical"))
    )
    databases = read_sheet(sheet_rows, schema.DATABASES, name="Database").dropna(
        subset="name"
    )
    databases = join_lookup(databases, physical_names, ["name"])
    peril = F.substring_index("name", "_", -1)
    database_variables = F.array(
        _variable_struct(F.concat(F.lit("srcedm_"), peril), "name"),
        _variable_struct(F.concat(F.lit("DB_"), peril), F.coalesce("physical", "name")),
    )
    per_database = join_lookup(databases, workbooks, [WORKBOOK_ID], "inner").select(
        WORKBOOK_ID, INFORCE_DATE_COLUMN, F.inline(database_variables)
    )
    return per_workbook.unionByName(per_database)


def get_published_variables(platform_objects: DataFrame) -> DataFrame:
    """Return the variables currently stored on the platform."""
    detail_fields = {
        INFORCE_DATE_COLUMN: "inforceDate",
        "value": "value",
        "status": "status",
    }
    published = get_objects_by_kind(platform_objects, "post_variable", **detail_fields)
    return published.select(
        INFORCE_DATE_COLUMN,
        *alias_columns(variable_name="name", variable_value="value"),
        "status"
    )


def get_latest_per_date(candidates: DataFrame) -> DataFrame:
    """Return the variables from the latest workbook for each in-force date."""
    latest_ids = (
        candidates.groupBy(INFORCE_DATE_COLUMN)
        .agg(F.max(WORKBOOK_ID).alias(WORKBOOK_ID))
        .select(WORKBOOK_ID)
    )
    return candidates.join(latest_ids, WORKBOOK_ID, "left_semi").drop(WORKBOOK_ID)


def find_blocking_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing rows for the incoming dates whose downstream processing has started but not finished."""
    dates = incoming.select(INFORCE_DATE_COLUMN).distinct()
    return join_lookup(
        existing.filter(F.col("status") != "FINISHED"),
        dates,
        [INFORCE_DATE_COLUMN],
        "left_semi",
    )


def overwrite_by_date(
    existing: DataFrame, incoming: DataFrame, blocking: DataFrame
) -> DataFrame:
    """Return the table with all rows replaced for each incoming date that is not blocked."""
    flagged = with_match_flag(
        with_match_flag(existing, incoming, [INFORCE_DATE_COLUMN], "offered"),
        blocking,
        [INFORCE_DATE_COLUMN],
        "blocked",
    )
    unchanged = flagged.filter(F.col("blocked") | ~F.col("offered")).select(
        *existing.columns,
        F.when(F.col("blocked"), "BLOCKED").otherwise("UNTOUCHED").alias("outcome")
    )
    inserts = join_lookup(
        incoming,
        blocking.select(INFORCE_DATE_COLUMN).distinct(),
        [INFORCE_DATE_COLUMN],
        "left_anti",
    )
    return union_all([unchanged, inserts.withColumn("outcome", F.lit("WRITTEN"))])


def _variable_struct(name: Column, value: ColumnOrName) -> Column:
    return named_struct(variable_name=name, variable_value=value)
