"""Reconciliation checks that verify data is preserved between the stages of a cycle.

The working table, import tables, exposure databases and geocoding summary are each compared with
the adjacent stage. A comparison has one row per group and attribute, with status MATCH (to the
cent), MISMATCH, or MISSING on one side. Mismatches are reported as results and never fail a job.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.functions.columns import fill_null
from perilworks.functions.text import matches_fully
from perilworks.operators.audit import list_periods
from perilworks.operators.imports.programs import PERIL_FAMILIES, get_programs_by_family
from perilworks.operators.imports.sites import build_site_locations
from perilworks.operators.platform import split
from perilworks.operators.relational import union_all
from perilworks.operators.totals import checks, drilldown, reconcile
from perilworks.operators.totals.attributes import (
    ALL_ATTRIBUTES,
    FLOOD_ONLY_ATTRIBUTES,
    extract_peril,
)
from perilworks.plans.defaults import CYCLE_TYPE, PERIOD
from perilworks.plans.handovers import SourceData, PlatformData
from perilworks.plans.inputs import read_databases
from perilworks.sources.delimited import COMMA, write_delimited
from perilworks.sources.import_files import ImportFiles
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, read_table

EXTRACTION = "extraction_reconcile"
IMPORT = "import_edm_reconcile"
GEOCODING = "edm_geocoding_reconcile"
THRESHOLDS = "geocode_threshold_check"

IMPORT_TOTALS = "import_totals"

_REPORTED_ATTRIBUTES = {
    EXTRACTION: ALL_ATTRIBUTES,
    IMPORT: ALL_ATTRIBUTES,
    GEOCODING: tuple(checks.GEOCODED_ATTRIBUTES),
}


def extraction_reconcile(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    periods: Sequence[str] | None = None,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Compare the working table's totals with those of the stored import tables.

    Import tables missing from the store are built first. Both sets of totals are stored and
    exported as 'working_totals.csv' and 'import_totals.csv'. The comparison is stored under this
    job's name, and the overall match result as 'extraction_reconcile_verdict'.
    """
    store = store or Store(spark)
    periods = periods or list_periods(read_table(spark, data_dir, "exposures"))
    source = SourceData(spark, data_dir, ImportFiles(store, periods, cycle_type))

    def publish_totals(name: str, compute_totals: Callable[[], DataFrame]) -> DataFrame:
        totals = store.replace(name, compute_totals())
        with store.export(f"{name}.csv") as output_dir:
            write_delimited(totals, output_dir, COMMA)
        return totals

    def compute_import_totals() -> DataFrame:
        source.store_missing_tables()
        return source.import_totals()

    with store.commit():
        stage_totals = run_concurrently(
            spark,
            partial(publish_totals, "working_totals", source.working_totals),
            partial(publish_totals, IMPORT_TOTALS, compute_import_totals),
        )
        comparison = store.replace(EXTRACTION, checks.compare_extraction(*stage_totals))
        store.replace(
            f"{EXTRACTION}_verdict", reconcile.summarize_reconciliation(comparison)
        )
    return comparison


def import_edm_reconcile(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
    reuse_totals: bool = False,
) -> DataFrame:
    """Compare the import totals with those of the cycle's exposure databases after the split.

    The latest workbook maps exposure groups to portfolios. The database totals are stored as
    'edm_totals', and the comparison under this job's name.

    With ``reuse_totals``, the import totals stored by ``extraction_reconcile`` are reused if they
    include the period. Import tables and product groups must not have changed since that run.
    """
    store = store or Store(spark)
    source = SourceData(spark, data_dir, ImportFiles(store, [period], cycle_type))
    platform = PlatformData(spark, data_dir, period, cycle_type)

    def get_import_totals() -> DataFrame:
        if reuse_totals and IMPORT_TOTALS in store:
            stored_totals = store.read(IMPORT_TOTALS).filter(
                F.col("date_value") == period
            )
            if not stored_totals.isEmpty():
                return stored_totals
        return materialize(source.import_totals())

    with store.commit():
        stage_totals = run_concurrently(
            spark,
            get_import_totals,
            lambda: store.replace("edm_totals", platform.split_totals()),
        )
        return store.replace(
            IMPORT, checks.compare_import(*stage_totals, platform.workbook)
        )


def edm_geocoding_reconcile(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Check that the geocoding summary adds up to each base portfolio's database totals.

    A difference indicates locations without an address or a coverage, which all analyses omit.
    """
    platform = PlatformData(spark, data_dir, period, cycle_type)
    summary, totals = run_concurrently(
        spark,
        lambda: materialize(platform.geocoding_summary()),
        lambda: materialize(
            platform.totals().select("portname", *checks.GEOCODED_ATTRIBUTES)
        ),
    )
    return checks.compare_geocoding(summary, totals, platform.workbook)


def geocode_threshold_check(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Check each portfolio's share per geocoding level against the latest workbook's thresholds.

    An out-of-range share is marked FAIL and indicates a change in address quality. If ``store``
    is given, the result is saved there and exported, partitioned by peril.
    """
    platform = PlatformData(spark, data_dir, period, cycle_type)
    results = checks.compare_thresholds(platform.geocoding_summary(), platform.workbook)
    if store is None:
        return results
    with store.commit():
        results = store.replace(THRESHOLDS, results)
        _export_by_peril(store, THRESHOLDS, results, "portname")
    return results


def control_totals_run(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Run all four reconciliation checks, store their details, and return each check's outcome.

    Flood and non-flood business are evaluated separately. A group or portfolio is mismatched if
    any of its totals differs, otherwise incomplete if one is missing, and otherwise matched.
    Details are stored as '<check>_<period>_<cycle type>' and the result as 'control_verdicts'.
    """
    store = store or Store(spark)
    check_names = [EXTRACTION, IMPORT, GEOCODING, THRESHOLDS]
    with store.commit():
        details = _run_checks(data_dir, store, period, cycle_type, check_names)
        return store.replace(
            "control_verdicts", reconcile.count_outcomes(details, check_names)
        )


def reconcile_report_wide(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Pivot the three reconciliations to one row per group and one difference column per attribute.

    Each check is exported as a flood and a non-flood report, partitioned by peril.
    """
    store = store or Store(spark)

    def export_report(report: DataFrame, check_name: str, is_flood: bool) -> None:
        attributes = _REPORTED_ATTRIBUTES[check_name]
        diff_cols = [
            f"{a}_diff"
            for a in attributes
            if is_flood or a not in FLOOD_ONLY_ATTRIBUTES
        ]
        df = report.filter(
            (F.col("check_name") == check_name) & (F.col("is_flood") == is_flood)
        )
        report_name = f"{check_name}_{'flood' if is_flood else 'non_flood'}"
        output_cols = ["name", *diff_cols, "status", "missing_count"]
        _export_by_peril(store, report_name, df.select(output_cols), "name")

    with store.commit():
        details = _run_checks(
            data_dir, store, period, cycle_type, list(_REPORTED_ATTRIBUTES)
        )
        report = store.replace("reconcile_report", reconcile.pivot_differences(details))
        exports = [
            (name, is_flood)
            for name in _REPORTED_ATTRIBUTES
            for is_flood in (False, True)
        ]
        run_concurrently(
            spark, *[partial(export_report, report, *args) for args in exports]
        )
    return report


def reconcile_location_drilldown(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
) -> DataFrame:
    """Find individual locations that differ between the import rows and the exposure databases.

    Use this to investigate a mismatch in ``import_edm_reconcile``. For each non-flood program, a
    differing location number is reported as MISSING_IN_EDM, EXTRA_IN_EDM, ROW_COUNT or VALUE.
    """
    programs = get_programs_by_family(*PERIL_FAMILIES)
    exposures = read_table(spark, data_dir, "exposures").filter(
        F.col("date_value") == period
    )
    return drilldown.find_location_differences(
        build_site_locations(exposures, programs),
        *read_databases(spark, data_dir, split.is_split(period, cycle_type)),
        [program.name for program in programs],
    )


def _export_by_peril(store: Store, name: str, lines: DataFrame, group_col: str) -> None:
    """Export a report partitioned by the peril of the group or portfolio in ``group_col``.

    Each partition is a directory. A peril that is not a safe directory name is sanitized and
    truncated, then suffixed with a hash of the original value to avoid collisions.
    """
    peril = fill_null(extract_peril(group_col), "")
    prefix = F.substring(F.regexp_replace(peril, "[^A-Za-z0-9]+", ""), 1, 20)
    safe_name = F.concat_ws("_", prefix, F.substring(F.sha2(peril, 256), 1, 16))
    partition_key = F.when(matches_fully(peril, "[A-Z0-9-]{1,40}"), peril).otherwise(
        safe_name
    )
    output_df = lines.withColumn("peril", partition_key).sortWithinPartitions(
        "peril", group_col
    )
    with store.export(f"{name}.csv") as output_dir:
        write_delimited(output_df, output_dir, COMMA, ["peril"])


def _run_checks(
    data_dir: Input,
    store: Store,
    period: str,
    cycle_type: str,
    check_names: Sequence[str],
) -> DataFrame:
    """Store each check's results and return their union with ``check_name`` and ``name`` columns.

    Each set of totals is computed only once, although most are used by two checks.
    """
    spark = store.spark
    source = SourceData(spark, data_dir, ImportFiles(store, [period], cycle_type))
    platform = PlatformData(spark, data_dir, period, cycle_type)
    working_totals, import_totals, edm_totals, summary = run_concurrently(
        spark,
        lambda: materialize(source.working_totals()),
        lambda: materialize(source.import_totals()),
        lambda: materialize(platform.split_totals()),
        lambda: materialize(platform.geocoding_summary()),
    )
    workbook = platform.workbook
    base_totals = platform.base_totals(edm_totals)
    comparisons = {
        EXTRACTION: lambda: checks.compare_extraction(working_totals, import_totals),
        IMPORT: lambda: checks.compare_import(import_totals, edm_totals, workbook),
        GEOCODING: lambda: checks.compare_geocoding(summary, base_totals, workbook),
        THRESHOLDS: lambda: checks.compare_thresholds(summary, workbook),
    }

    def run_check(check_name: str) -> DataFrame:
        results = store.replace(
            f"{check_name}_{period}_{cycle_type}", comparisons[check_name]()
        )
        group_col = "exposure_group" if check_name == EXTRACTION else "portname"
        return results.withColumns(
            {"check_name": F.lit(check_name), "name": F.col(group_col)}
        )

    return union_all(
        run_concurrently(spark, *[partial(run_check, name) for name in check_names])
    )
