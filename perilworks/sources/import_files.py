"""Import tables and files in the store: one of each per period, cycle type, program and kind."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when
from perilworks.functions.times import PERIOD_PATTERN
from perilworks.operators.imports.layouts import (
    FILE_TYPES,
    build_file_name,
    file_name_parts,
)
from perilworks.operators.imports.programs import Program
from perilworks.sources import files
from perilworks.sources.delimited import read_delimited, write_delimited, write_header
from perilworks.sources.store import Store

FILE_NAME_COLUMN = "file_name"
_TABLE_NUMBER_COLUMN = "table_number"


@dataclass(frozen=True)
class ImportFiles:
    """Reader and writer for the import tables and files of the given periods.

    A table is stored under its standard name, and its text files under '<prefix><name>.tsv'.
    Multiple tables are written in one pass but replaced independently, so a rerun does not affect
    other periods or programs.
    """

    store: Store
    periods: Sequence[str]
    cycle_type: str
    prefix: str = ""

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]+", self.cycle_type or ""):
            raise ValueError(
                f"a cycle type such as 'Quarterly' is needed, not {self.cycle_type!r}"
            )
        for period in self.periods:
            if not re.fullmatch(PERIOD_PATTERN, period or ""):
                raise ValueError(
                    f"a period of the form yyyymm is needed, not {period!r}"
                )

    def names(
        self, programs: Sequence[Program], kind: str
    ) -> dict[tuple[str, str], str]:
        """Return the standard table names, keyed by (period, program name)."""
        return {
            (period, program.name): build_file_name(
                period, self.cycle_type, program.name, kind
            )
            for period in self.periods
            for program in programs
        }

    def has_tables(self, programs: Sequence[Program], kind: str) -> bool:
        return all(name in self.store for name in self.names(programs, kind).values())

    def has_any_table(self, programs: Sequence[Program]) -> bool:
        table_names = [
            name for kind in FILE_TYPES for name in self.names(programs, kind).values()
        ]
        return any(name in self.store for name in table_names)

    def read_tables(self, programs: Sequence[Program], kind: str) -> DataFrame:
        return self.store.read(*self.names(programs, kind).values())

    def write_tables(
        self,
        df: DataFrame,
        programs: Sequence[Program],
        kind: str,
        keep_stored: bool = False,
    ) -> DataFrame:
        """Write ``df`` as one table per period and program, and return the written rows.

        With ``keep_stored``, tables that already exist in the store are skipped.
        """
        table_names = dict(enumerate(self.names(programs, kind).values()))
        if keep_stored:
            table_names = {
                index: name
                for index, name in table_names.items()
                if name not in self.store
            }
        folder = self.store.new_folder(f"import_{kind.lower()}s")
        period_df = df.filter(F.col("date_value").isin(list(self.periods)))
        # Each task sorts by the partition column, and integers sort much faster than long names.
        indexed_df = period_df.withColumn(
            _TABLE_NUMBER_COLUMN, self._number_of_row(programs)
        )
        output_df = indexed_df.filter(
            F.col(_TABLE_NUMBER_COLUMN).isin(list(table_names))
        )
        output_df.write.parquet(folder, partitionBy=_TABLE_NUMBER_COLUMN)
        partition_paths = files.list_partition_folders(self.store.spark, folder)
        with self.store.commit():
            for index, name in table_names.items():
                self.store.publish(name, partition_paths.get(str(index)), df.schema)
        return (
            self.store.spark.read.schema(output_df.schema)
            .parquet(folder)
            .drop(_TABLE_NUMBER_COLUMN)
        )

    def export(
        self,
        df: DataFrame,
        programs: Sequence[Program],
        kind: str,
        columns: Sequence[Column],
    ) -> DataFrame:
        """Export ``columns`` of ``df`` as TSV and return the records read back, with ``file_name``.

        Files with no records are still written with a header row.
        """
        spark = self.store.spark
        folder = self.store.new_folder(f"{kind.lower()}_files")
        output_df = df.select(*columns, self._name_of_row(kind).alias(FILE_NAME_COLUMN))
        write_delimited(output_df, folder, partition_by=[FILE_NAME_COLUMN])
        partition_paths = files.list_partition_folders(spark, folder)
        with self.store.commit():
            for name in self.names(programs, kind).values():
                if name not in partition_paths:
                    partition_paths[name] = f"{folder}/{FILE_NAME_COLUMN}={name}"
                    write_header(spark, partition_paths[name], output_df.columns[:-1])
                self.store.publish(f"{self.prefix}{name}.tsv", partition_paths[name])
        return read_delimited(spark, [folder], output_df.schema)

    def _number_of_row(self, programs: Sequence[Program]) -> Column:
        """Return the index of each row's table in ``names``, or null if there is no match."""

        def index_of(column_name: str, values: Iterable[str]) -> Column:
            return case_when(
                (F.col(column_name) == value, i) for i, value in enumerate(values)
            )

        periods = dict.fromkeys(self.periods)
        program_names = dict.fromkeys(p.name for p in programs)
        return (
            index_of("date_value", periods) * len(program_names)
            + index_of("program", program_names)
        ).cast("int")

    def _name_of_row(self, kind: str) -> Column:
        parts = file_name_parts(
            F.col("date_value"), self.cycle_type, F.col("program"), kind
        )
        return F.concat_ws("_", *map(F.lit, parts))
