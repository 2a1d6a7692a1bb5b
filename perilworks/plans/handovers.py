"""Source and platform datasets for hand-over reconciliation, each read from its own tables."""

from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.operators.imports.flood import materialize_flood_exposures
from perilworks.operators.imports.layouts import FILE_TYPES
from perilworks.operators.imports.programs import (
    PERIL_FAMILIES,
    PROGRAM_NAMES,
    TOTALLED_PROGRAMS,
    Program,
)
from perilworks.operators.imports.tables import core_rows, group_by_schema
from perilworks.operators.platform import split
from perilworks.operators.platform.databases import in_cycle
from perilworks.operators.relational import union_all
from perilworks.operators.totals import geocoding, imported, loaded, working
from perilworks.operators.workbooks import sheets
from perilworks.plans.inputs import read_databases
from perilworks.sources.import_files import ImportFiles
from perilworks.sources.tables import Input, read_table


class SourceData:
    """Insurer data: the working table and the import tables for the selected periods."""

    def __init__(self, spark: SparkSession, data_dir: Input, import_files: ImportFiles):
        self.spark, self.stored = spark, import_files
        period_filter = F.col("date_value").isin(list(import_files.periods))
        self.exposures = read_table(spark, data_dir, "exposures").filter(period_filter)
        self.lookups = read_table(spark, data_dir, "flood_lookups")
        self.products = read_table(spark, data_dir, "product_groups")
        self._flood: DataFrame | None = None
        self._flood_lock = Lock()

    def flood(self) -> DataFrame:
        """Return the flood exposures, materializing them only once across concurrent callers."""
        with self._flood_lock:
            if self._flood is None:
                self._flood = materialize_flood_exposures(
                    self.exposures, core_only=True
                )
            return self._flood

    def working_totals(self) -> DataFrame:
        """Compute working table totals for all programs. Each non-flood location is one policy."""
        peril_totals = working.peril_totals(self.exposures, self.products)
        return union_all(
            [
                peril_totals.withColumn("policy_count", F.col("location_count")),
                working.compute_commercial_flood_totals(self.flood(), self.lookups),
                working.compute_excess_and_other_flood_totals(self.flood()),
            ]
        )

    def import_totals(self) -> DataFrame:
        """Compute totals from the stored import tables, or from the exposures before extraction."""
        if self.stored.has_any_table(TOTALLED_PROGRAMS):
            self.store_missing_tables()
            get_tables = self.stored.read_tables
            peril_totals = imported.compute_peril_totals(get_tables, self.products)
        else:
            get_tables = partial(core_rows, self.flood(), self.lookups)
            peril_totals = imported.derive_peril_totals(self.exposures, self.products)
        return union_all([imported.compute_flood_totals(get_tables), peril_totals])

    def store_missing_tables(self) -> None:
        def write_if_missing(programs: Sequence[Program], kind: str) -> None:
            if not self.stored.has_tables(programs, kind):
                source = (
                    self.exposures
                    if programs[0].family in PERIL_FAMILIES
                    else self.flood()
                )
                rows = core_rows(source, self.lookups, programs, kind)
                self.stored.write_tables(rows, programs, kind, keep_stored=True)

        table_specs = [
            (group, kind)
            for group in group_by_schema(TOTALLED_PROGRAMS)
            for kind in FILE_TYPES
        ]
        run_concurrently(
            self.spark, *[partial(write_if_missing, *spec) for spec in table_specs]
        )


class PlatformData:
    """Platform data: a cycle's exposure databases and the latest workbook to interpret them."""

    def __init__(
        self, spark: SparkSession, data_dir: Input, period: str, cycle_type: str
    ):
        cycle_filter = in_cycle(period, cycle_type)
        self.accounts, self.locations = read_databases(spark, data_dir, cycle_filter)
        self.workbook = sheets.get_latest_workbook(
            read_table(spark, data_dir, "sheet_rows")
        )
        self.is_split = split.is_split(period, cycle_type)

    def totals(self) -> DataFrame:
        return loaded.compute_portfolio_totals(self.accounts, self.locations)

    def split_totals(self) -> DataFrame:
        """Compute portfolio totals after adding the sub-portfolios."""
        accounts = split.apply_split(self.accounts, self.is_split)
        return loaded.compute_portfolio_totals(accounts, self.locations)

    def base_totals(self, split_totals: DataFrame) -> DataFrame:
        """Return totals in which the workbook's base portfolios have their pre-split values.

        The split never adds to a program's own portfolio, so ``split_totals`` can usually be
        reused to avoid a second pass.
        """
        is_program = F.col("portname").isin(*PROGRAM_NAMES)
        non_program_portfolios = sheets.read_base_portfolios(self.workbook).filter(
            ~is_program
        )
        return split_totals if non_program_portfolios.isEmpty() else self.totals()

    def geocoding_summary(self) -> DataFrame:
        return geocoding.summarize_geocoding(self.accounts, self.locations)
