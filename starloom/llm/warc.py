"""Write pages as WARC 1.1 archives with an index, and read records back through that index.

Each record is a separate gzip member, which allows random access by offset. The index is a
Parquet table of offset, length, URL and digest. To read, filter the index: the selected records are
sorted by file and offset, and nearby byte ranges are coalesced into a single read.

Archives are accessed through PyArrow file systems, so any shared storage they support works:
a mounted directory, HDFS, S3 or GCS.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators.joins import lookup
from starloom.runtime import absolute_path, pin, shuffle_partitions

FILE_BYTES = 2**30
# Records at most MAX_GAP_BYTES apart are coalesced into one read of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 8 * 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_ROW_BATCH_SIZE = 256
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = """file string, offset bigint, length bigint, url string, payload_digest string,
            record_type string, page_id bigint, refers_to bigint"""
_RECORDS_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
              payload_digest string, payload_bytes bigint, payload binary"""


def write_archives(
    pages: DataFrame,
    base_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row's ``page_id``, ``url`` and ``html``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. ``base_dir`` must not
    already contain an index. Only indexed files are read, so orphan files from a lost executor are
    harmless.

    A null html is written as an empty payload. A null URL becomes ``urn:page:<id>``, and spaces and
    control characters in a URL are percent-encoded. A null id sorts lowest, and all rows tied for
    the largest id are responses. Other columns are ignored, and empty input yields an empty index.
    """
    spark = pages.sparkSession
    base_dir = absolute_path(spark, base_dir)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), concat_ws(':', 'urn:page', page_id)) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", sha2("payload", 256))
    by_hash = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        expr("max(struct(page_id, url)) AS original"), count("*").alias("n")
    )
    pages = lookup(
        pages, pin(originals.where("n > 1").drop("n")), ["content"], "page_id, url"
    )
    pages = pages.withColumn(
        "original", expr("if(original.page_id <=> page_id, NULL, original)")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            yield from _write_file(
                base_dir, chain([first_row], rows), warc_date, file_bytes
            )

    _map_rows(pages, write_partition, _INDEX_SCHEMA).write.parquet(f"{base_dir}/index")
    return read_index(spark, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the archive index, one row per record, with ``file`` resolved to an absolute path."""
    base_dir = absolute_path(spark, base_dir)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{base_dir}/index")
    return index.withColumn("file", concat(lit(f"{base_dir}/"), "file"))


def read_records(index_rows: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Fetch and parse the records of some index rows, raising if a payload fails its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, and the page's ``payload_digest``
    (base32 SHA-1), ``payload_bytes`` and ``payload``; the last is null for a revisit.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for uri, entries in groupby(rows, itemgetter("file")):
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_file(path) as archive:
                for group in coalesce_ranges(
                    map(itemgetter("offset", "length"), entries), max_gap
                ):
                    start = group[0][0]
                    data = memoryview(archive.read_at(sum(group[-1]) - start, start))
                    for offset, length in group:
                        yield _parse_record(
                            zlib.decompress(
                                data[offset - start :][:length], _GZIP_WBITS
                            )
                        )

    # The index is far smaller than the data it references, so its size must not drive parallelism.
    ranges = index_rows.select("file", "offset", "length").repartition(
        shuffle_partitions(index_rows.sparkSession),
        "file",
        expr(f"offset div {MAX_READ_BYTES}"),
    )
    return _map_rows(
        ranges.sortWithinPartitions("file", "offset"), read_partition, _RECORDS_SCHEMA
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for ``index_rows``.

    A revisit record takes its HTML from the response it refers to, looked up in ``index``.
    """
    join_key = "struct(payload_digest, coalesce(refers_to, page_id) AS holder) AS key"
    requested = index_rows.selectExpr("page_id", "url", join_key)
    responses = index.where("record_type = 'response'").selectExpr(
        "file", "offset", "length", join_key
    )
    matched = responses.join(
        requested.select("key").distinct().hint("merge"), "key", "left_semi"
    )
    records = read_records(matched.dropDuplicates(["key"]))
    payloads = records.selectExpr(join_key, "string(payload) AS html")
    return lookup(requested, pin(payloads), ["key"], "page_id, url").drop("key")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single read."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, in small batches to bound memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROW_BATCH_SIZE)
        )
        results = func(chain.from_iterable(chunk.to_pylist() for chunk in chunks))
        for rows in batched(results, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_target_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    """Serialize one WARC record as a gzip member, omitting header fields that are ``None``."""
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _build_page_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Build a page's record and index entry. A revisit has the HTTP header but no payload."""
    payload = page["payload"]
    original = page["original"]
    entry = {
        "url": _escape_target_uri(page["url"]),
        "payload_digest": _digest(payload),
        "record_type": "revisit" if original else "response",
        "page_id": page["page_id"],
        "refers_to": original and original["page_id"],
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": entry["url"],
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["content"]
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = _HTTP_HEADER % len(payload)
    return (
        _build_gzip_member(fields, http_header + (b"" if original else payload)),
        entry,
    )


def _write_file(
    base_dir: str, pages: Iterator[dict], warc_date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to a new archive until it reaches ``file_bytes``, yielding their index entries.

    The file is written with an ``.open`` suffix and renamed once it is complete.
    """
    name = f"{uuid.uuid4().hex}.warc.gz"
    file_system, archive_dir = _resolve_filesystem(f"{base_dir}/archives")
    file_system.create_dir(archive_dir)
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": warc_date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with file_system.open_output_stream(
        f"{archive_dir}/{name}.open", None, 2**20
    ) as archive:
        offset = archive.write(
            _build_gzip_member(warcinfo, b"format: WARC File Format 1.1\r\n")
        )
        for page in pages:
            record, entry = _build_page_record(page, warc_date)
            yield entry | {
                "file": f"archives/{name}",
                "offset": offset,
                "length": len(record),
            }
            offset += archive.write(record)
            if offset >= file_bytes:
                break
    file_system.move(f"{archive_dir}/{name}.open", f"{archive_dir}/{name}")


def _split_header(message: bytes) -> tuple[dict, bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} fails its digest."
        )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
