"""Tests for WARC round trips and random access to gzip members. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from homeledger.llm import jobs, warc
from homeledger.llm.corpus import read_corpus_table
from homeledger.operators import skew
from tests.support.tables import assert_same_rows

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
EDGE_CASE_PAGES = [
    (5, None, None),
    (3, "", ""),
    (-1, "http://a.example/ă b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (7, "http://b.example/", WARC_LIKE_PAYLOAD),
    (7, "http://b.example/", WARC_LIKE_PAYLOAD),
    (8, "http://c.example/", "<p>ș\x00</p>" * 500_000),
    (None, "http://d.example/", WARC_LIKE_PAYLOAD),
]
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_match_reference(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    assert_same_rows(
        jobs.archive_pages(spark, sample_dir).collect(), expected_records(pages)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages(spark, table, tmp_path, min_revisit_bytes):
    output_dir = tmp_path / "50% of ș"
    streams = warc.write_archives(
        table("pages", EDGE_CASE_PAGES), f"{output_dir}/streams", min_revisit_bytes
    )
    warc.normalize_archives(streams, f"{output_dir}/indexed")
    records = warc.read_pages(warc.read_index(spark, f"{output_dir}/indexed"))
    assert_same_rows(
        records.select(SUMMARY_COLUMNS).collect(),
        expected_records(EDGE_CASE_PAGES, min_revisit_bytes),
    )
    header_injection_row = records.filter("page_id = -1").first()
    assert (
        header_injection_row.url
        == "http://a.example/%C4%83%20b%0D%0AWARC-Type:%20revisit"
    )
    assert header_injection_row.payload == WARC_LIKE_PAYLOAD.encode()


def test_records_are_unchanged_when_revisits_exceed_broadcast_limit(
    spark, table, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    pages = EDGE_CASE_PAGES + [
        (page_id, "http://e.example/", str(page_id if page_id % 3 else 0))
        for page_id in range(10, 310)
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        streams = warc.write_archives(table("pages", pages), f"{tmp_path}/streams")
    warc.normalize_archives(streams, f"{tmp_path}/indexed")
    records = warc.read_pages(warc.read_index(spark, f"{tmp_path}/indexed"))
    assert_same_rows(records.select(SUMMARY_COLUMNS).collect(), expected_records(pages))


def test_normalize_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, table, tmp_path
):
    records = [
        record(1, b""),
        record(2, WARC_LIKE_PAYLOAD.encode()),
        record(3, bytes(range(256)) * 999),
    ]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    sources = table("archives", [(str(tmp_path / "whole.warc.gz"),)] * 2 + [(None,)])
    [result] = warc.normalize_archives(sources, str(tmp_path / "indexed")).collect()
    assert (result.records, result.error) == (3, None)

    path = Path(result.path.removeprefix("file:"))
    content = path.read_bytes()
    index = map(json.loads, Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines())
    assert gzip.decompress(content) == b"".join(records)
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records

    selected_entries = warc.read_index(spark, str(tmp_path / "indexed")).filter(
        "record_id = '<urn:x:2>'"
    )
    assert [row.payload for row in warc.read_records(selected_entries).collect()] == [
        WARC_LIKE_PAYLOAD.encode()
    ]


def test_corrupt_archives_keep_complete_records_and_report_errors(table, tmp_path):
    valid_record = record(1, b"fine")
    corrupt_archives = {
        "cut-record": (gzip.compress(valid_record + record(2, b"x" * 99)[:-50]), 1),
        "cut-stream": (
            gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
            1,
        ),
        "no-length": (
            gzip.compress(valid_record + b"WARC/1.0\r\nWARC-Type: x\r\n\r\n"),
            1,
        ),
        "huge-length": (
            gzip.compress(
                valid_record + b"WARC/1.0\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\n"
            ),
            1,
        ),
        "no-record": (gzip.compress(b"<html>"), 0),
        "no-gzip": (valid_record, 0),
    }
    for name, (content, _) in corrupt_archives.items():
        (tmp_path / name).write_bytes(content)
    result_df = warc.normalize_archives(
        table("archives", [(str(tmp_path / name),) for name in corrupt_archives]),
        f"{tmp_path}/out",
    )
    record_counts = {
        Path(row.source).name: row.records for row in result_df.collect() if row.error
    }
    assert record_counts == {
        name: n_records for name, (_, n_records) in corrupt_archives.items()
    }


def test_empty_table_and_non_empty_output_directory(spark, table, tmp_path):
    pages = table("pages", [], tmp_path)
    assert jobs.archive_pages(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))
