"""Read and write tab- and comma-delimited files with a header row.

Values are quoted where needed and quotes are escaped by doubling, so tabs, quotes, backslashes,
line breaks and leading or trailing whitespace all survive a round trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perilworks.functions.columns import any_of
from perilworks.sources import files
from perilworks.sources.quoted_records import read_records

TAB = "\t"
COMMA = ","
MALFORMED = "malformed_record"

# Multiline files are not splittable (one task per file), so cap the number of records per file.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which causes a NUL character next to a quote to be dropped on read.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_delimited(
    df: DataFrame,
    folder: str,
    separator: str = TAB,
    partition_by: Sequence[str] = (),
    null_value: str = "",
) -> None:
    """Write ``df`` to a new folder of delimited part files, each with a header row."""
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.partitionBy(*partition_by).csv(
        folder, sep=separator, lineSep="\n", nullValue=null_value
    )


def write_header(spark: SparkSession, folder: str, headers: Sequence[str]) -> None:
    """Write a tab-delimited file containing only the header row."""
    files.create_text(spark, f"{folder}/part-00000.csv", TAB.join(headers) + "\n")


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    separator: str = TAB,
    line_sep: str = "\n",
    multiline: bool = True,
) -> DataFrame:
    """Read delimited files, failing if a file's header does not match ``schema``.

    With ``multiline``, values may contain line breaks and each file is read by a single task.
    Otherwise files are splittable.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, sep=separator, lineSep=line_sep
    )
    return reader.csv(
        list(paths),
        multiLine=multiline,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED,
    )


def read_headers(spark: SparkSession, path: str, separator: str = TAB) -> list[str]:
    """Return the column headers of a file, or of the files in a folder."""
    return _split_header(_read_first_line(spark, path), separator)


def read_external_files(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = TAB,
    multiline: bool = True,
) -> DataFrame:
    """Read external files, which must contain the columns of ``schema`` in any order and case.

    Extra columns are dropped. If a record does not match the declared types, its raw text is
    preserved in an additional ``malformed_record`` column.
    """
    target_schema = StructType.fromDDL(schema)
    header_line = _read_first_line(spark, path)
    file_schema, columns = _match_headers(
        target_schema, _split_header(header_line, separator), path
    )
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    return read_delimited(
        spark, [path], file_schema, separator, line_sep, multiline
    ).select(columns)


def read_sheets(
    spark: SparkSession, folder: str, sheet_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read each sheet from '<name>.csv' with all columns as strings, skipping missing sheets.

    File names are matched on letters only, since not every sheet name is a valid file name.
    """

    def normalize_name(name: str) -> str:
        return "".join(filter(str.isalpha, name.lower()))

    def read_sheet(path: str) -> DataFrame:
        schema = ", ".join(
            f"`{h}` string" for h in read_headers(spark, path, COMMA) if h
        )
        return read_external_files(spark, path, schema, COMMA).drop(MALFORMED)

    paths = {
        normalize_name(file): f"{folder}/{file}"
        for file in files.list_names(spark, folder)
    }
    sheet_paths = {
        name: paths.get(normalize_name(f"{name}.csv")) for name in sheet_names
    }
    return {name: read_sheet(path) for name, path in sheet_paths.items() if path}


def read_database_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV database dump, treating empty fields and 'null' (case-insensitive) as null.

    Databases quote every value that contains a quote, so a dump can be read in parallel even with
    multiline values. Records with a value that cannot be cast are flagged in ``malformed_record``.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = _read_quoted_csv(spark, path, target_schema.names)
    normalized_df = raw_df.withColumns(
        {
            name: F.when(~F.lower(name).isin("", "null"), F.col(name))
            for name in target_schema.names
        }
    )
    fields_to_cast = [
        field for field in target_schema if field.dataType != StringType()
    ]
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in fields_to_cast
    }
    cast_failed = any_of(
        F.col(name).isNotNull() & value.isNull() for name, value in casts.items()
    )
    malformed_record = F.coalesce(
        MALFORMED, F.when(cast_failed, F.to_json(F.struct(*casts)))
    )
    return normalized_df.withColumns({**casts, MALFORMED: malformed_record})


def _read_quoted_csv(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings, failing if any header differs from the first file's."""
    header_line = _read_first_line(spark, path).removesuffix("\r")
    target_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    file_schema, columns = _match_headers(
        target_schema, _split_header(header_line, COMMA), path
    )
    header_error = F.raise_error(
        F.concat("file", F.lit(" has another header than the first file"))
    )
    is_data = F.when(~F.col("is_header"), F.col("record") != "").when(
        F.lower("record") != F.lower(F.lit(header_line)), header_error
    )
    options = _DIALECT | {"header": False, "columnNameOfCorruptRecord": MALFORMED}
    ddl = ", ".join(f"`{name}` string" for name in file_schema.names)
    parsed = F.inline(F.array(F.from_csv("record", ddl, options)))
    return read_records(spark, path).filter(is_data).select(parsed).select(columns)


def _match_headers(
    target_schema: StructType, headers: Sequence[str], path: str
) -> tuple[StructType, list[Column]]:
    """Return the file's read schema and a projection to the target columns plus ``MALFORMED``."""
    header_map = {header.lower(): header for header in headers}
    missing = [name for name in target_schema.names if name.lower() not in header_map]
    if missing:
        raise ValueError(f"{path} lacks the headers {', '.join(missing)}")
    types = {field.name.lower(): field.dataType for field in target_schema}
    file_schema = StructType(
        [
            StructField(h, types.get(h.lower(), StringType()))
            for h in [*headers, MALFORMED]
        ]
    )
    columns = [
        F.col(f"`{header_map[name.lower()]}`").alias(name)
        for name in target_schema.names
    ]
    return file_schema, [*columns, F.col(MALFORMED)]


def _read_first_line(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    lines_df = spark.read.text(path, lineSep="\n")
    first_row = lines_df.filter(F.col("_metadata.file_block_start") == 0).first()
    if first_row is None:
        raise ValueError(f"{path} has no header")
    return first_row.value


def _split_header(line: str, separator: str) -> list[str]:
    return [header.strip('"') for header in line.strip("\ufeff\r").split(separator)]
