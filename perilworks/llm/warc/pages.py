"""Archive and restore web pages as WARC records with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, fill_null
from perilworks.llm.corpus import let, text_or_empty
from perilworks.llm.warc.source import read_warc, write_warc
from perilworks.llm.workspace import Workspace
from perilworks.operators.relational import join_lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_HEADER_SCHEMA = "warc_page_id bigint, target_uri string, record_type string, record_id string, refers_to string"
# The base32hex alphabet produced by Spark's conv(), and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, without an algorithm prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        ]
        digits = F.concat(*[F.lpad(group, 8, "0") for group in groups])
        return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, captured at ``date``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits that refer to it. Null ids sort lowest.
    Duplicate rows produce duplicate records. Null ``html`` becomes an empty payload, a null ``url``
    becomes about:blank, and payloads are never truncated. Other columns are ignored, and empty
    input leaves the output directory empty.
    """
    payload = text_or_empty("html").cast("binary")
    with_digest = pages.select(
        "page_id",
        "url",
        *alias_columns(payload=payload, digest=payload_digest(payload)),
    )
    duplicate_digests = (
        with_digest.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(stored_id=F.max("page_id"), copies=F.count("*")))
        .filter(F.col("copies") > 1)
    )
    with Workspace(pages.sparkSession) as workspace:
        joined = join_lookup(
            with_digest, workspace.write(duplicate_digests), ["digest"]
        )
        write_warc(joined.select(_record_columns(date)), path)


def restore_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit takes the payload of its response, with that page's id as ``refers_to``. Both are null
    if the response is missing. If given, ``payload_exprs`` are named expressions over ``payload``
    that replace it in the output. They are evaluated during the scan to avoid shuffling payloads.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}
    page_cols = alias_columns(
        page_id="warc_page_id", url="target_uri", record_type="record_type"
    )

    def read_records(record_type: str, schema: str) -> DataFrame:
        return read_warc(spark, path, schema, where=F.col("record_type") == record_type)

    raw_responses = read_records("response", f"{_PAGE_HEADER_SCHEMA}, payload binary")
    responses = Workspace(spark).write(
        raw_responses.select(*page_cols, "record_id", *alias_columns(**payload_exprs))
    )
    targets = responses.select(
        *alias_columns(target="record_id", refers_to="page_id"), *payload_exprs
    )
    revisits = read_records("revisit", _PAGE_HEADER_SCHEMA).select(
        *page_cols, F.col("refers_to").alias("target")
    )
    resolved = join_lookup(
        revisits, targets.dropDuplicates(["target"]), ["target"]
    ).drop("target")
    return resolved.unionByName(responses.drop("record_id"), allowMissingColumns=True)


def _record_columns(date: str) -> list[Column]:
    stored_id = F.col("stored_id")
    is_revisit = stored_id.isNotNull() & ~stored_id.eqNullSafe(F.col("page_id"))
    http_headers = F.map_from_arrays(
        F.lit(["Content-Type", "Content-Length"]),
        F.array(
            F.lit("text/html; charset=utf-8"), F.octet_length("payload").cast("string")
        ),
    )
    return alias_columns(
        record_type=F.when(is_revisit, "revisit").otherwise("response"),
        record_id=_record_id("page_id"),
        date=F.lit(date),
        target_uri=fill_null("url", "about:blank"),
        content_type=F.lit("application/http; msgtype=response"),
        payload_digest=F.concat(F.lit("sha1:"), "digest"),
        refers_to=F.when(is_revisit, _record_id("stored_id")),
        warc_profile=F.when(is_revisit, _REVISIT_PROFILE),
        warc_page_id="page_id",
        http_start_line=F.lit("HTTP/1.1 200 OK"),
        http_headers=http_headers,
        payload=F.when(~is_revisit, F.col("payload")),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID so that task retries write the same ids."""
    name_hash = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
