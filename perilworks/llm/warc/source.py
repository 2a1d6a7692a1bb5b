"""The ``warc`` data source.

The read schema controls column pruning: content blocks are skipped unless it includes ``payload``
or an ``http_`` column. Any column not listed in RECORD_SCHEMA maps to the header of the same name,
with underscores for hyphens, such as ``warc_ip_address``. Predicates on the record type and all
other header columns are evaluated before the content block is read.
"""

import io
import operator
import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilworks.llm.batches import BATCH_BYTES, Batches, configure_workers
from perilworks.llm.warc.records import (
    WarcRecord,
    format_record,
    gzip_member,
    read_header_fields,
    scan_records,
)

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string, "
    "payload_digest string, refers_to string, content_length bigint, headers map<string,string>, "
    "http_start_line string, http_headers map<string,string>, payload binary, "
    "file string, offset bigint"
)
# Maps column names to standard WARC header names.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_BLOCK_COLUMNS = {"http_start_line", "http_headers", "payload"}
_OTHER_COLUMNS = {"headers", "file", "offset"}
_INDEX_SUFFIX = ".offsets"
_INDEX_STEP = 1 << 16
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, allowed: value in allowed,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    *,
    where: Column | str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Each task reads about ``split_bytes``, which defaults to Spark's maxPartitionBytes. Small files
    are packed into one partition, and a large file is split if it has a sidecar offset index from
    ``write_warc``. Missing headers are null, an empty directory yields no rows, and a corrupt file
    raises an error that includes its path.

    Only the predicates in ``where`` are pushed down. Spark 4.1 caches pushed predicates on the
    loaded source, so pushing down a later filter would also affect other uses of the DataFrame.
    """
    _register_data_source(spark)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {"split_bytes": split_bytes, "push_down": where is not None}
    records = spark.read.format("warc").schema(schema).options(**options).load(path)
    # Always true, but Spark treats it as nondeterministic, which blocks pushdown of later filters.
    pushdown_barrier = F.spark_partition_id() >= 0
    return records if where is None else records.where(where).where(pushdown_barrier)


def write_warc(
    records: DataFrame,
    output_dir: str,
    *,
    gzip_level: int = 1,
    file_bytes: int = 1 << 30,
) -> None:
    """Append archives of up to about ``file_bytes`` each; ``gzip_level`` 0 disables compression.

    Columns have the same meaning as on read. Null headers are omitted, a null payload is written
    as empty, and content lengths are computed. Files are committed only after all tasks succeed,
    and each task's output is committed exactly once.
    """
    _register_data_source(records.sparkSession)
    options = {"gzip_level": gzip_level, "file_bytes": file_bytes}
    records.write.format("warc").options(**options).mode("append").save(output_dir)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        split_bytes = int(self.options.get("split_bytes", 128 << 20))
        push_down = self.options.get("push_down", "true").lower() == "true"
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), split_bytes, push_down
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or name a new folder"
            )
        level = self.options.get("gzip_level", 1)
        size = self.options.get("file_bytes", 1 << 30)
        return WarcWriter(self.options["path"], int(level), int(size))


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, location: str, schema: pa.Schema, split_bytes: int, push_down: bool
    ):
        self.location = _to_absolute_path(location)
        self.schema = schema
        self.split_bytes = split_bytes
        self.push_down = push_down
        self.header_columns = {
            field.name: (
                _header_name(field.name).lower(),
                pa.types.is_integer(field.type),
            )
            for field in schema
            if field.name not in _BLOCK_COLUMNS | _OTHER_COLUMNS
        }
        self.tests: list[tuple[str, Callable[[Any], bool]]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for condition in filters:
            attribute = getattr(getattr(condition, "child", condition), "attribute", ())
            predicate = _filter_to_predicate(condition) if self.push_down else None
            if (
                predicate
                and len(attribute) == 1
                and attribute[0] in self.header_columns
            ):
                self.tests.append((attribute[0], predicate))
            else:
                yield condition

    def partitions(self) -> list[ds.InputPartition]:
        groups, group_bytes = [[]], 0
        for path, start, end in self._byte_ranges():
            if group_bytes and group_bytes + end - start > self.split_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((path, start, end))
            group_bytes += end - start
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Batches:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(self._rows(*split) for split in partition.value):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _byte_ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        is_file = filesystem.get_file_info(root).is_file
        selector = (
            [root, root + _INDEX_SUFFIX]
            if is_file
            else fs.FileSelector(root, recursive=True)
        )
        sizes = {
            file.path: file.size
            for file in filesystem.get_file_info(selector)
            if file.is_file
        }
        for path, size in sorted(sizes.items()):
            is_archive = path == root or path.endswith((".warc", ".warc.gz"))
            if is_archive and size and "/_" not in path[len(root.rstrip("/")) :]:
                step = self.split_bytes if path + _INDEX_SUFFIX in sizes else size
                yield from (
                    (path, start, min(start + step, size))
                    for start in range(0, size, step)
                )

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with filesystem.open_input_file(path) as file:
            if end - start < file.size():
                with filesystem.open_input_file(path + _INDEX_SUFFIX) as index:
                    offsets = [*map(int, index.read().split()), file.size()]
                start, end = (
                    offsets[bisect_left(offsets, bound)] for bound in (start, end)
                )
            try:
                for record in scan_records(
                    io.BufferedReader(file, 1 << 20), start, end
                ):
                    row = self._header_values(record)
                    if all(predicate(row[name]) for name, predicate in self.tests):
                        row |= {
                            "headers": record.headers,
                            "file": path,
                            "offset": record.offset,
                        }
                        yield row | _parse_block(record) if needs_block else row
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path}: {error}") from error

    def _header_values(self, record: WarcRecord) -> dict[str, Any]:
        values = {}
        for name, (header, is_integer) in self.header_columns.items():
            value = record.headers.get(header)
            values[name] = int(value) if is_integer and value is not None else value
        return values


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, location: str, gzip_level: int, file_bytes: int):
        self.location = _to_absolute_path(location)
        self.gzip_level = gzip_level
        self.file_bytes = file_bytes
        self.drafts = f"_drafts-{uuid.uuid4().hex}"

    def write(self, batches: Batches) -> _WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(staging_dir := f"{root}/{self.drafts}")
        records = (self._encode(row) for batch in batches for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}"
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}", None, 1 << 20
            ) as file:
                offsets = self._fill(file, chain([first_record], records))
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}{_INDEX_SUFFIX}"
            ) as index:
                index.write("\n".join(map(str, offsets)).encode())
            file_names += [name + _INDEX_SUFFIX, name]
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/{self.drafts}/{name}", f"{root}/{name}")
        self._remove_drafts()

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        self._remove_drafts()

    def _remove_drafts(self) -> None:
        """Delete this writer's private staging directory, which holds only uncommitted files."""
        filesystem, root = fs.FileSystem.from_uri(self.location)
        if (
            filesystem.get_file_info(f"{root}/{self.drafts}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{root}/{self.drafts}")

    def _fill(self, file: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        """Write records until the file reaches its size limit and return its split offsets."""
        offsets, bytes_written = [0], 0
        for record in records:
            if bytes_written - offsets[-1] >= _INDEX_STEP:
                offsets.append(bytes_written)
            bytes_written += file.write(record)
            if bytes_written >= self.file_bytes:
                break
        return offsets

    def _encode(self, row: dict[str, Any]) -> bytes:
        column_headers = {
            _header_name(name): value
            for name, value in row.items()
            if value is not None and name not in _BLOCK_COLUMNS | _OTHER_COLUMNS
        }
        fields = [*(row.get("headers") or ()), *column_headers.items()]
        headers = {name.lower(): (name, value) for name, value in fields}
        headers.pop("content-length", None)
        block = row.get("payload") or b""
        if start_line := row.get("http_start_line"):
            lines = [
                f"{name}: {value}" for name, value in row.get("http_headers") or ()
            ]
            block = "\r\n".join([start_line, *lines, "", ""]).encode() + block
        record = format_record(dict(headers.values()), block)
        return gzip_member(record, self.gzip_level) if self.gzip_level else record


def _register_data_source(spark: SparkSession) -> None:
    configure_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _to_absolute_path(location: str) -> str:
    return location if ":/" in location else os.path.abspath(location)


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _parse_block(record: WarcRecord) -> dict[str, Any]:
    """Return the raw payload, plus the start line and headers if the block is an HTTP message."""
    values = {}
    if record.headers.get("content-type", "").startswith("application/http"):
        values["http_start_line"] = record.readline().decode(errors="replace").strip()
        values["http_headers"] = read_header_fields(record)
    return values | {"payload": record.read()}


def _filter_to_predicate(condition: ds.Filter) -> Callable[[Any], bool] | None:
    """Convert a filter to a predicate with SQL null semantics, or None if it is unsupported."""
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return lambda value: (value is None) == isinstance(condition, ds.IsNull)
    negated = isinstance(condition, ds.Not)
    base_filter = condition.child if negated else condition
    compare = _COMPARISONS.get(type(base_filter))
    if compare is None or (
        isinstance(base_filter, ds.In) and None in base_filter.value
    ):
        return None
    return (
        lambda value: value is not None and compare(value, base_filter.value) != negated
    )
