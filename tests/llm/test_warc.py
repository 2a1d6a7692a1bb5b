import base64
import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilworks.llm.warc import archive_pages, read_warc, restore_pages, write_warc
from perilworks.llm.warc.records import format_record, gzip_member
from perilworks.llm.warc.source import WarcDataSource
from tests.support import get_final_plan, collect_sorted_tuples

# Synthetic records that mimic the output of third-party WARC writers.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 0\r\nX-Note: a\r\n\tb\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
    b"Content-Length: 37\r\n\r\nHTTP/1.1 200 OK\r\nA: 1\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def scan(path, schema: str, *filters: ds.Filter) -> list[tuple]:
    """Run the WARC data source reader in-process, calling it as Spark would."""
    reader = WarcDataSource({"path": str(path)}).reader(StructType.fromDDL(schema))
    assert list(reader.pushFilters(list(filters))) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_with_deduplicated_payloads(spark, table, tmp_path):
    long_html = "<p>é</p>" * 300_000
    fake_header = "\r\n\r\nWARC/1.1\r\n\0"
    pages = [
        (None, "u", long_html),
        (1, "u", long_html),
        (2, None, None),
        (3, "a\r\nb", ""),
    ]
    pages += [(4, "u", long_html), (4, "u", long_html), (5, "u", fake_header)]
    schema = "page_id bigint, url string, html string, payload int, digest int"
    archive_pages(table(pages, schema), str(tmp_path))
    columns = ["page_id", "url", "record_type", "refers_to", "payload"]
    assert collect_sorted_tuples(restore_pages(spark, str(tmp_path)), *columns) == [
        *[(page_id, "u", "revisit", 4, long_html.encode()) for page_id in (None, 1)],
        *[
            (2, "about:blank", "revisit", 3, b""),
            (3, "a%0D%0Ab", "response", None, b""),
        ],
        *[(4, "u", "response", None, long_html.encode())] * 2,
        (5, "u", "response", None, fake_header.encode()),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    digest = base64.b32encode(hashlib.sha1(long_html.encode()).digest())
    assert decompressed.count(b"WARC-Payload-Digest: sha1:" + digest) == 4
    assert decompressed.count(long_html.encode()) == 2


def test_splits_large_files_and_pushes_down_predicates(spark, table, tmp_path):
    rng = random.Random(1)
    schema = "x_rank bigint, record_type string, payload binary"
    rows = [
        (n, ["resource", "metadata"][n % 2], rng.randbytes(9_000)) for n in range(60)
    ]
    write_warc(
        table(rows, schema).coalesce(1), str(tmp_path), gzip_level=0, file_bytes=400_000
    )
    assert len(list(tmp_path.glob("*.warc"))) == 2
    predicate = "record_type = 'resource' AND x_rank >= 10"
    filtered = read_warc(
        spark, str(tmp_path), schema, where=predicate, split_bytes=150_000
    )
    assert not re.search(r"Filter \(.*(record_type|x_rank)", get_final_plan(filtered))
    actual = collect_sorted_tuples(filtered.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in actual] == rows[10::2] and len(
        {row[3] for row in actual}
    ) > 2


@pytest.mark.parametrize(
    "contents",
    [
        b"".join(THIRD_PARTY_RECORDS),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "gzip per record", "gzip as a whole"],
)
def test_reads_third_party_archives(tmp_path, contents):
    (path := tmp_path / "crawl.warc").write_bytes(contents)
    assert scan(path, "record_type string, x_note string, payload binary") == [
        ("warcinfo", "a b", b""),
        ("response", None, b"WARC/1.0\r\n\r\n"),
    ]
    assert scan(path, "x_note string", ds.Not(ds.EqualTo(("x_note",), "c"))) == [
        ("a b",)
    ]
    path.write_bytes(contents[:-15])
    with pytest.raises(ValueError, match="crawl.warc.*cut short"):
        scan(path, "record_type string")


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    payload = random.Random(2).randbytes(99_000)
    request = gzip_member(format_record({"WARC-Type": "request"}, payload), 1)
    response = gzip_member(format_record({"WARC-Type": "response"}, b"wanted"), 1)
    # Deliberately corrupt the request body so that decompressing it fails.
    (tmp_path / "a.warc.gz").write_bytes(
        request[:-70_000] + b"\xff" * 70_000 + response
    )
    schema = "record_type string, payload binary"
    assert scan(tmp_path, schema, ds.In(("record_type",), ("response",))) == [
        ("response", b"wanted")
    ]
    assert scan(tmp_path, "record_type string") == [("request",), ("response",)]
    with pytest.raises(ValueError, match="a.warc.gz"):
        scan(tmp_path, schema)


def test_empty_input(spark, table, tmp_path):
    archive_pages(
        table([], "page_id bigint, url string, html string"), str(tmp_path / "empty")
    )
    assert scan(tmp_path / "empty", "record_type string") == []


@pytest.mark.parametrize("where", [None, "content_length >= 0"])
def test_downstream_filter_does_not_leak_when_dataframe_is_reused(
    spark, tmp_path, where
):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = read_warc(spark, str(tmp_path), where=where)
    assert records.union(records.filter("record_type = 'response'")).count() == 3
    assert records.count() == 2
