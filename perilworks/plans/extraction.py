"""Extraction jobs that build the modelling platform's import files from the working table.

The book is modelled in fifteen programs, each defined by a territory and a peril, and every program
has an account file and a location file. The ``import_`` jobs return those rows for all periods
without writing anything; ``data_extraction`` and ``import_files_full_layout`` write the files. The
working table is not deduplicated, so that the control totals can reveal duplicates.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.functions.amounts import total
from perilworks.functions.columns import alias_columns, fill_null
from perilworks.operators.audit import list_periods
from perilworks.operators.imports import layouts, sites
from perilworks.operators.imports.flood import (
    materialize_flood_exposures,
    materialize_flood_exposures_with_periods,
)
from perilworks.operators.imports.layouts import ACCOUNT, FILE_TYPES, LOCATION
from perilworks.operators.imports.programs import (
    PERIL_FAMILIES,
    PROGRAM_NAMES,
    ProgramFamily,
    Program,
    get_programs_by_family,
    get_programs_by_name,
)
from perilworks.operators.imports.tables import (
    complete_rows,
    core_rows,
    group_by_schema,
)
from perilworks.operators.relational import create_literal_df, union_all
from perilworks.plans.defaults import CYCLE_TYPE
from perilworks.sources.import_files import FILE_NAME_COLUMN, ImportFiles
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, read_table, read_tables


def import_accounts_mainland(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build account rows for mainland earthquake, fire-following, other-wind and wildfire programs.

    A location outside the territories becomes an account in each program whose peril is flagged as
    modelled for that location.
    """
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.MAINLAND)


def import_accounts_hurricane(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build account rows for the mainland hurricane book, with and without flood cover.

    Policies with flood cover go to USHU_Full and USIF_Full, and the others to USHU_Leak. The line
    of business is derived from the first recognised substring in the reinsurance bucket.
    """
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.HURRICANE)


def import_accounts_caribbean(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build account rows for the Caribbean earthquake and hurricane programs.

    Includes reinsured locations in Puerto Rico and the Virgin Islands that are covered for the
    peril, whether or not they are flagged as modelled. Client business is excluded.
    """
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.CARIBBEAN)


def import_accounts_flood_other(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build account rows for single-location flood policies, with attachment point and deductible.

    Like all flood rows, each is emitted twice: for the windstorm (USFL) and flood (USIF) models.
    """
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.OTHER_FLOOD)


def import_accounts_flood_commercial(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Aggregate commercial flood buildings into association policies with their blanket terms.

    Premiums are summed, while a blanket limit, deductible or sublimit is counted once. Associations
    missing from the lookup have no account number and are dropped.
    """
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.COMMERCIAL_FLOOD)


def import_accounts_flood_excess(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Aggregate excess flood buildings into association policies, summing limits and premiums."""
    return _build_import_rows(spark, data_dir, ACCOUNT, ProgramFamily.EXCESS_FLOOD)


def import_locations_perils(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build one location row per account row of the nine mainland, hurricane and island programs.

    Limits and deductibles are those of the program's peril. Postal centroid coordinates are set
    to 0, so that the platform geocodes the address itself.
    """
    return _build_import_rows(spark, data_dir, LOCATION, *PERIL_FAMILIES)


def import_locations_flood_other(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build location rows for single-location flood policies, using ground-up values.

    The attachment point is added to the building value, so that the whole building is modelled
    and not only the insured layer. The deductible applies at policy level, so the site has none.
    """
    return _build_import_rows(spark, data_dir, LOCATION, ProgramFamily.OTHER_FLOOD)


def import_locations_flood_commercial(
    spark: SparkSession, data_dir: Input
) -> DataFrame:
    """Build location rows for commercial flood buildings, with elevation and per-building terms.

    A multi-storey building gets a second, single-storey row that holds only its contents.
    Buildings missing from the association or elevation lookup are dropped.
    """
    return _build_import_rows(spark, data_dir, LOCATION, ProgramFamily.COMMERCIAL_FLOOD)


def import_locations_flood_excess(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Build location rows for excess flood buildings, using attachment points as deductibles.

    As in commercial flood, a multi-storey building gets a second row for its contents.
    """
    return _build_import_rows(spark, data_dir, LOCATION, ProgramFamily.EXCESS_FLOOD)


def import_locations_wildfire(
    spark: SparkSession,
    data_dir: Input,
    *,
    excluded_policies: Sequence[str] = sites.SUPPRESSION_EXCLUDED_POLICIES,
) -> DataFrame:
    """Return each location's wildfire-specific building features and suppression flag.

    The flag marks Californian homes with active fire suppression. It is never set for
    ``excluded_policies``.
    """
    exposures = read_table(spark, data_dir, "exposures")
    locations = sites.build_site_locations(
        exposures, get_programs_by_name(["USWF"]), excluded_policies
    )
    features = alias_columns(
        wfroofsys="roofsys",
        wfroofgeom="roofgeom",
        wfroofage="roofage",
        cladding="cladding",
        wfarchitect="architect",
    )
    return locations.select(
        "date_value", "locnum", "locname", "bldgclass", *features, "wfsuppress"
    )


def data_extraction(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    periods: Sequence[str] | None = None,
    cycle_type: str = CYCLE_TYPE,
    programs: Sequence[str] = PROGRAM_NAMES,
) -> DataFrame:
    """Store the programs' account and location tables and export each as tab-delimited text.

    ``periods`` defaults to all periods in the working table. A rerun overwrites only the requested
    periods and programs. Returns a manifest of all files, including empty ones, with record counts
    and amounts read back from the exported text.
    """
    sources = _ExtractionSources(spark, data_dir, periods, programs, core_only=True)
    target = ImportFiles(store or Store(spark), sources.periods, cycle_type)

    def write_and_export(group: Sequence[Program], kind: str) -> DataFrame:
        rows = target.write_tables(
            core_rows(*sources.of(group), group, kind), group, kind
        )
        return _select_control_amounts(target.export(rows, group, kind, rows.columns))

    return _publish_import_files(target, programs, write_and_export)


def import_files_full_layout(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    periods: Sequence[str] | None = None,
    cycle_type: str = CYCLE_TYPE,
    programs: Sequence[str] = PROGRAM_NAMES,
    cedant: str = "CED1",
    excluded_policies: Sequence[str] = sites.SUPPRESSION_EXCLUDED_POLICIES,
) -> DataFrame:
    """Export files like ``data_extraction``, but in the platform's full layout with all constants.

    Every amount gets a currency, and coverage columns are prefixed with the program's peril.
    Accounts include the ``cedant``, and ``excluded_policies`` get no wildfire suppression flag.

    The standard file names are prefixed with 'platform_'. The underlying tables overwrite those
    written by ``data_extraction``, so that reconciliation checks what was delivered.
    """
    sources = _ExtractionSources(spark, data_dir, periods, programs)
    target = ImportFiles(
        store or Store(spark), sources.periods, cycle_type, prefix="platform_"
    )

    def export(
        rows: DataFrame, header_group: Sequence[Program], kind: str
    ) -> DataFrame:
        group_rows = rows.filter(
            F.col("program").isin([program.name for program in header_group])
        )
        columns = layouts.build_platform_projection(
            header_group[0], kind, rows.columns, cedant
        )
        return _select_control_amounts(
            target.export(group_rows, header_group, kind, columns)
        )

    def write_and_export(group: Sequence[Program], kind: str) -> DataFrame:
        full_layout_rows = complete_rows(
            *sources.of(group), group, kind, excluded_policies
        )
        rows = target.write_tables(full_layout_rows, group, kind)
        header_groups = layouts.group_by_headers(group, kind)
        export_tasks = [
            partial(export, rows, header_group, kind) for header_group in header_groups
        ]
        return union_all(run_concurrently(spark, *export_tasks))

    return _publish_import_files(target, programs, write_and_export)


def _build_import_rows(
    spark: SparkSession, data_dir: Input, kind: str, *families: ProgramFamily
) -> DataFrame:
    needs_lookups = families[0] in (
        ProgramFamily.COMMERCIAL_FLOOD,
        ProgramFamily.EXCESS_FLOOD,
    )
    lookups = read_table(spark, data_dir, "flood_lookups") if needs_lookups else None
    exposures = read_table(spark, data_dir, "exposures")
    return core_rows(exposures, lookups, get_programs_by_family(*families), kind)


class _ExtractionSources:
    """Source data for an extraction, read in at most three scans of the working table.

    One scan selects the flood rows and collects the periods. The other two read the accounts and
    the locations of all other programs, and have few columns in common.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Input,
        periods: Sequence[str] | None,
        program_names: Sequence[str],
        core_only: bool = False,
    ):
        if periods is not None and not periods:
            raise ValueError("at least one period is needed")
        self._exposures, self._lookups = read_tables(
            spark, data_dir, "exposures", "flood_lookups"
        )
        if all(
            program.family in PERIL_FAMILIES
            for program in get_programs_by_name(program_names)
        ):
            self._flood, self.periods = None, periods or list_periods(self._exposures)
        elif periods:
            period_exposures = self._exposures.filter(
                F.col("date_value").isin(list(periods))
            )
            self._flood = materialize_flood_exposures(
                period_exposures, core_only=core_only
            )
            self.periods = periods
        else:
            self._flood, self.periods = materialize_flood_exposures_with_periods(
                self._exposures, core_only
            )

    def of(self, group: Sequence[Program]) -> tuple[DataFrame, DataFrame]:
        """Return the exposures and lookups for a group of programs that share a schema."""
        return (
            self._exposures if group[0].family in PERIL_FAMILIES else self._flood
        ), self._lookups


def _select_control_amounts(records: DataFrame) -> DataFrame:
    """Select each record's file name and control amount (policy limit or building value)."""
    amount_column = next(
        c for c in records.columns if c.lower().endswith(("blanlimamt", "cv4val"))
    )
    return records.select(FILE_NAME_COLUMN, F.col(amount_column).alias("amount"))


def _publish_import_files(
    target: ImportFiles,
    program_names: Sequence[str],
    write_and_export: Callable[[Sequence[Program], str], DataFrame],
) -> DataFrame:
    """Write and export all tables concurrently in a single commit, and return the manifest."""
    if not program_names:
        raise ValueError("at least one program is needed")
    spark = target.store.spark
    programs = get_programs_by_name(program_names)
    table_specs = [
        (group, kind) for group in group_by_schema(programs) for kind in FILE_TYPES
    ]
    with target.store.commit():
        amounts = run_concurrently(
            spark, *[partial(write_and_export, *spec) for spec in table_specs]
        )
    return _build_manifest(target, programs, union_all(amounts))


def _build_manifest(
    target: ImportFiles, programs: Sequence[Program], amounts: DataFrame
) -> DataFrame:
    """List the programs' files with their row counts and amount totals (zero for empty files)."""
    aggregations = alias_columns(row_count=F.count("*"), amount_total=total("amount"))
    totals = amounts.groupBy(FILE_NAME_COLUMN).agg(*aggregations)
    entries = [
        (period, program, kind, name)
        for kind in FILE_TYPES
        for (period, program), name in target.names(programs, kind).items()
    ]
    schema = (
        f"date_value string, program string, kind string, {FILE_NAME_COLUMN} string"
    )
    files = create_literal_df(target.store.spark, entries, schema)
    metrics = [fill_null(name, 0).alias(name) for name in ("row_count", "amount_total")]
    return files.join(totals, FILE_NAME_COLUMN, "left").select(*files.columns, *metrics)
