"""Tests that archives are valid WARC, every record is indexed and pages round-trip unchanged."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from starloom.llm.warc import coalesce_ranges, read_pages, read_records, write_archives
from starloom.runtime import create_metrics_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text

# Synthetic pages. The last field is the page ID that a revisit record should refer to, if any.
PAGES = [
    (1, "http://example.org/a", "<p>same é</p>", 7),
    (7, "http://example.org/b", "<p>same é</p>", None),
    (7, "http://example.org/b", "<p>same é</p>", None),
    (None, "http://example.org/c", "<p>same é</p>", 7),
    (None, None, "alone", None),
    (2, None, None, 3),
    (3, "http://example.org/é x\r\nWARC-Type: forged", "", None),
    (4, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00", None),
    (5, "http://example.org/long", generate_text(1, 200_000), None),
    *(
        (n, f"http://example.org/{n}", generate_text(n, 40), None)
        for n in range(100, 400)
    ),
]


def create_pages_df(spark, rows=PAGES):
    df = create_metrics_df(
        spark, rows, "page_id bigint, url string, html string, original bigint"
    )
    return df.select("*", *(lit(0).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def test_pages_round_trip_through_archives(spark, tmp_path):
    index_df = write_archives(
        create_pages_df(spark), str(tmp_path / "a b"), file_bytes=30_000
    )
    expected = []
    for page_id, _, html, original_id in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (page_id, record_type, original_id, digest, len(payload), stored_payload)
        )
    assert_same_rows(read_records(index_df).drop("url"), expected)

    selected_df = read_pages(index_df.filter("page_id IN (1, 2, 3, 150)"), index_df)
    assert sorted(selected_df.collect()) == [
        PAGES[0][:3],
        (2, "urn:page:2", ""),
        (3, "http://example.org/é%20x%0D%0AWARC-Type:%20forged", ""),
        (150, "http://example.org/150", generate_text(150, 40)),
    ]


def test_archives_can_be_read_sequentially_without_index(spark, tmp_path):
    write_archives(
        create_pages_df(spark), str(tmp_path), min_revisit_bytes=1, file_bytes=30_000
    )
    files = list((tmp_path / "archives").iterdir())
    records = []
    for file in files:
        with gzip.open(file) as archive:
            while version := archive.readline():
                lines = iter(archive.readline, b"\r\n")
                records.append(
                    dict(line.decode()[:-2].split(": ", 1) for line in lines)
                )
                archive.read(int(records[-1]["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(files) > 3 and len(records) == len(PAGES) + len(files)
    page_id_by_record = {
        r["WARC-Record-ID"]: r["Page-ID"] for r in records if "Page-ID" in r
    }
    original_ids = [
        page_id_by_record[r["WARC-Refers-To"]]
        for r in records
        if r["WARC-Type"] == "revisit"
    ]
    assert original_ids == ["7", "7"]


def test_rejects_corrupted_payload_and_archive_overwrite(spark, tmp_path):
    index_df = write_archives(create_pages_df(spark, PAGES[:1]), str(tmp_path))
    entry = index_df.first()
    file = Path(re.sub("^file:", "", entry.file))
    data = file.read_bytes()
    # Deliberately corrupt the payload so that the digest check fails.
    corrupted = gzip.compress(
        gzip.decompress(data[entry.offset :]).replace(b"same", b"sane")
    )
    file.write_bytes(data[: entry.offset] + corrupted)
    with pytest.raises(PythonException, match="fails its digest"):
        read_records(index_df.withColumn("length", lit(len(corrupted)))).collect()
    with pytest.raises(AnalysisException):
        write_archives(create_pages_df(spark, PAGES[:1]), str(tmp_path))


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 45), (96, 200)]
    groups = coalesce_ranges(ranges, max_gap=5, max_read=60)
    assert list(groups) == [ranges[:3], ranges[3:5], ranges[5:]]


def test_empty_input(spark, tmp_path):
    assert (
        read_records(
            write_archives(create_pages_df(spark, []), str(tmp_path))
        ).collect()
        == []
    )
