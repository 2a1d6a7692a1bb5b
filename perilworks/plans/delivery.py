"""The final steps of a cycle: exporting its results and handing them off to post-processing."""

from pyspark.sql import DataFrame, SparkSession

from perilworks.concurrency import run_concurrently
from perilworks.operators.results import catalogue
from perilworks.operators.workbooks import post_processing, work_lists
from perilworks.operators.workflow import batch_types
from perilworks.operators.workflow.batches import filter_jobs_by_batches
from perilworks.plans.inputs import read_batches
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, read_table, read_tables


def export_list(spark: SparkSession, data_dir: Input) -> DataFrame:
    """List what each workbook exports to its results database: analyses first, then groups.

    The first entry is the seed: its job creates the database, and the other jobs depend on it.
    """
    return work_lists.build_export_list(read_table(spark, data_dir, "sheet_rows"))


def export_contents(spark: SparkSession, data_dir: Input) -> DataFrame:
    """List each results database's contents, numbered with analyses before groups, then by name."""
    return catalogue.list_exported_results(read_table(spark, data_dir, "analyses"))


def export_verify(
    spark: SparkSession, data_dir: Input, *, store: Store | None = None
) -> DataFrame:
    """Verify that each results database contains exactly the results its export batch requested.

    Each name in a batch is MATCHED, MISSING or EXTRA. Writes the database contents to
    'export_contents', the comparison to 'export_comparison' and batch summaries to 'export_verdicts'.
    """
    store = store or Store(spark)
    jobs, analyses = read_tables(spark, data_dir, "jobs", "analyses")
    export_jobs = filter_jobs_by_batches(
        jobs, read_batches(spark, data_dir), batch_types.EXPORT
    )

    def write_verification() -> None:
        comparison = catalogue.verify_exports(export_jobs, analyses)
        stored_comparison = store.replace("export_comparison", comparison)
        store.replace(
            "export_verdicts", catalogue.summarize_export_checks(stored_comparison)
        )

    def write_contents() -> None:
        store.replace("export_contents", catalogue.list_exported_results(analyses))

    with store.commit():
        run_concurrently(spark, write_verification, write_contents)
    return store.read("export_comparison")


def post_processing_variables(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return each workbook's input variables for downstream post-processing as name-value rows.

    They give the cycle's databases by peril, its period, results database and model version, and
    its products. The in-force date is the period's last day. A workbook without a valid period
    produces no rows.
    """
    sheet_rows, platform_objects = read_tables(
        spark, data_dir, "sheet_rows", "platform_objects"
    )
    return post_processing.build_variables(sheet_rows, platform_objects)


def post_processing_publish(
    spark: SparkSession, data_dir: Input, *, store: Store | None = None
) -> DataFrame:
    """Overwrite each in-force date's variables, unless downstream work on that date is still open.

    Each date uses the variables of its latest workbook. Rows that block a date are written to
    'blocking_variables'. Returns the updated 'post_variables' table, where each row's outcome is
    WRITTEN, BLOCKED or UNTOUCHED.
    """
    store = store or Store(spark)
    initial = post_processing.get_published_variables(
        read_table(spark, data_dir, "platform_objects")
    )
    existing = store.read_or("post_variables", initial).drop("outcome")
    candidates = post_processing_variables(spark, data_dir)
    incoming = materialize(post_processing.get_latest_per_date(candidates))
    with store.commit():
        blocking_rows = post_processing.find_blocking_rows(existing, incoming)
        blocking_rows = store.replace("blocking_variables", blocking_rows)
        published = post_processing.overwrite_by_date(existing, incoming, blocking_rows)
        return store.replace("post_variables", published)
