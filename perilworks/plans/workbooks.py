"""Validate and load configuration workbooks, and derive work lists from them.

A workbook is edited by hand and drives a whole cycle, so without validation a typo would only
surface days later as a failed job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.operators.relational import with_row_number
from perilworks.operators.workbooks import (
    checks,
    documents,
    intake,
    name_rules,
    schema,
    work_lists,
)
from perilworks.operators.workbooks.sheets import WORKBOOK_ID, materialize_sheets
from perilworks.sources.delimited import read_sheets
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, WithChanges, read_table


def add_workbook(
    spark: SparkSession, data_dir: Input, *, sheet_folder: str, store: Store
) -> DataFrame:
    """Validate a new workbook and, if it has no errors, append it to the stored 'sheet_rows' table.

    ``sheet_folder`` contains one CSV file per sheet, named after the sheet. The workbook is
    assigned the next id, making it the latest, which other jobs use by default. Returns the
    validation findings.
    """
    sheets = read_sheets(spark, sheet_folder, [*schema.SHEETS, schema.PAIRS])
    if not sheets:
        raise FileNotFoundError(f"{sheet_folder} has no sheet of a workbook")
    existing_rows = read_table(spark, WithChanges(data_dir, store), "sheet_rows")
    latest_id = existing_rows.agg(F.max(WORKBOOK_ID)).first()[0] or 0
    new_rows = materialize(intake.to_sheet_rows(sheets, latest_id + 1))
    findings = materialize(
        checks.run_all_checks(new_rows, checks.profile_sheets(new_rows))
    )
    if findings.filter(checks.severity() == "ERROR").isEmpty():
        with store.commit():
            store.start_from("sheet_rows", existing_rows)
            store.append("sheet_rows", new_rows)
    return findings.withColumn("severity", checks.severity())


def workbook_structure_checks(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find missing sheets, headers and settings, and settings with an invalid type or format.

    STRUCT-001 is a missing sheet, STRUCT-002 a missing header and STRUCT-003 a missing setting.
    TYPE-002 and FMT-001 flag invalid setting values. For duplicate settings, the last row is used.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    findings = checks.validate_structure(sheet_rows, checks.profile_sheets(sheet_rows))
    return findings.select(
        WORKBOOK_ID, "sheet", "code", F.col("header").alias("subject")
    )


def workbook_cell_checks(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find cells that are empty, duplicated, malformed, out of range or in the wrong date order.

    The codes are NULL-001, DUPLICATE, FMT-001 or NOT-NUMERIC, RANGE-001 and BUS-002. Sheets with
    a missing header are skipped, since every row would report the same error.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return checks.validate_cells(sheet_rows, checks.profile_sheets(sheet_rows)).drop(
        "value"
    )


def workbook_reference_checks(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find unresolved cross-sheet references and violations of multi-row business rules.

    REF codes flag unknown databases, portfolios, profiles, schemes, treaties and results. BUS-001
    is a database without a base portfolio, and BUS-005 a duplicate peril and product group pair.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return name_rules.validate_names(sheet_rows, name_rules.CROSS_SHEET_RULES)


def workbook_grouping_checks(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find groups that are unnamed, duplicated or empty, or that reference an item not yet defined.

    A group may contain portfolios, analyses and groups from earlier rows, which prevents circular
    references. An empty group is only a warning.
    """
    findings = checks.validate_groupings(read_table(spark, data_dir, "sheet_rows"))
    severity = checks.severity().alias("severity")
    return findings.select(WORKBOOK_ID, "row_num", "header", "code", "value", severity)


def workbook_load(
    spark: SparkSession, data_dir: Input, *, store: Store | None = None
) -> DataFrame:
    """Run all checks on every workbook and return its status: VALID unless it has errors.

    Stores the findings as 'workbook_findings', the statuses as 'workbooks', and each workbook as a
    JSON document in 'workbooks.json', overwriting the output of any previous load.
    """
    store = store or Store(spark)
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    sheet_profiles = materialize(checks.profile_sheets(sheet_rows))
    materialized_sheets = materialize_sheets(
        sheet_rows, *checks.SEPARATELY_VALIDATED_SHEETS
    )
    findings = checks.run_all_checks(
        sheet_rows, sheet_profiles, materialized_sheets
    ).withColumn("severity", checks.severity())
    with store.commit():
        findings = store.replace("workbook_findings", findings)
        summary = store.replace(
            "workbooks",
            documents.summarize_validation(
                materialized_sheets, sheet_profiles, findings
            ),
        )
        with store.export("workbooks.json") as output_dir:
            documents.build_documents(sheet_rows, summary).write.json(output_dir)
    return summary


def treaty_database_pairs(spark: SparkSession, data_dir: Input) -> DataFrame:
    """List the treaties to create in each database, numbered by treaty and database name.

    A treaty is defined once in the workbook but must exist in every database whose analyses
    apply it. Treaties not defined in the workbook are excluded.
    """
    pairs = work_lists.get_treaty_database_pairs(
        read_table(spark, data_dir, "sheet_rows")
    ).drop("cells")
    key_cols = ["treaty_name", "db_name"]
    detail_cols = [
        F.col("position").cast("int"),
        "analysis_count",
        "treaty_type",
        "occurrence_limit",
    ]
    return with_row_number(pairs, "position", key_cols, within=[WORKBOOK_ID]).select(
        WORKBOOK_ID, *key_cols, *detail_cols
    )
