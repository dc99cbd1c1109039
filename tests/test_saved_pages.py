"""Importing saved HTML files reproduces the fetched pages. The corrupt files here are synthetic test data."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from homeledger.cli import main
from homeledger.operators import skew
from homeledger.plans.importing import import_saved_crawl
from homeledger.plans.quarantine import BROKEN_LINES, QUARANTINED_FILES
from homeledger.plans.scraping import probe_status
from homeledger.sources.saved_pages import (
    BinaryFileCrawl,
    DistributedCrawl,
    open_saved_crawl,
)
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table
from tests.support.awkward import FEEDS, JULY
from tests.support.tables import assert_same_rows, write_tables

TEXT = "<p>Iași, 100 €</p>\r\n"


def save(crawl_dir, entries, files, *extra_lines):
    lines = [
        json.dumps(entry, default=lambda timestamp: timestamp.isoformat())
        for entry in entries
    ]
    contents = {f"pages/{name}": content for name, content in files.items()}
    for name, content in (
        contents | {"manifest/0.jsonl": "\n".join([*lines, *extra_lines]).encode()}
    ).items():
        (crawl_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (crawl_dir / name).write_bytes(content)
    return str(crawl_dir)


def entry(fetch_id, file_name, charset=None, **overrides):
    fetch = {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "kind": "recheck",
        "url": "u",
        "fetched_at": JULY,
    }
    return fetch | {"file_name": file_name, "charset": charset} | overrides


def test_full_crawl_round_trips(spark, awkward_dir, tmp_path):
    pages = pq.read_table(f"{awkward_dir}/fetched_pages.parquet").to_pylist()
    entries, files = [], {}
    for page in pages:
        name = "{kind}/{fetch_id}.html".format(**page)
        charset = ("UTF-8", "UTF-16LE", "GB18030")[page["fetch_id"] % 3]
        entries.append(
            page
            | {
                "html": None,
                "file_name": None if page["html"] is None else name,
                "charset": charset,
            }
        )
        files |= {} if page["html"] is None else {name: page["html"].encode(charset)}
    data_dir = write_tables(tmp_path / "data", feeds=FEEDS, fetched_pages=pages[:1])
    main(["import-html", save(tmp_path / "saved", entries, files), data_dir])

    original_df = read_table(spark, awkward_dir, "fetched_pages").distinct()
    assert_same_rows(
        read_table(spark, data_dir, "fetched_pages").collect(), original_df.collect()
    )
    assert_same_rows(
        probe_status(spark, data_dir).collect(),
        probe_status(spark, awkward_dir).collect(),
    )


@pytest.mark.parametrize("reader", [BinaryFileCrawl, DistributedCrawl])
def test_files_are_decoded_by_charset_or_quarantined(
    spark, awkward_dir, tmp_path, reader
):
    html_with_meta = (
        '<!-- <meta charset="ascii"> --><meta content="text/html; charset=ISO-8859-16">'
        + TEXT
    )
    # Each case is (file name, manifest charset, file bytes, expected text or failure outcome).
    cases = [
        ("a b+c%20ș.html", "ISO-8859-16", TEXT.encode("iso8859-16"), TEXT),
        ("outranked", "UTF-8", html_with_meta.encode(), html_with_meta),
        ("declared", None, html_with_meta.encode("iso8859-16"), html_with_meta),
        ("marked", None, TEXT.encode("utf-16"), TEXT),
        ("mark kept", "UTF-8", TEXT.encode("utf-8-sig"), "\ufeff" + TEXT),
        ("x=1/plain.gz", "", TEXT.encode(), TEXT),
        ("empty", "UTF-8", b"", ""),
        ("damaged", "UTF-8", TEXT.encode() + b"\xff", "undecodable"),
        ("unknown", "no-such-charset", b"a", "undecodable"),
        ("huge", "UTF-8", bytes(2_000), "unreadable"),
        ("../manifest/0.jsonl", "UTF-8", None, "missing"),
        (None, None, None, "missing"),
    ]
    entries = [
        entry(fetch_id, name, charset)
        for fetch_id, (name, charset, *_) in enumerate(cases)
    ]
    files = {name: content for name, _, content, _ in cases if content is not None} | {
        "stray": b"?",
        "void": b"",
    }
    saved_dir = save(
        tmp_path / "saved here",
        [*entries, entries[0], entry(20, "empty", final_url="")],
        files,
        "{cut",
    )
    feeds_df = read_table(spark, awkward_dir, "feeds")
    root = str(tmp_path / "out")

    def run_import():
        crawl = reader(spark, saved_dir, max_page_bytes=1_000)
        return sorted(import_saved_crawl(spark, crawl, feeds_df, root).collect())

    *rows, shared_file_row = run_import()
    for row, (_, _, content, expected) in zip(rows, cases, strict=True):
        success_result = (
            "imported",
            len(content or b""),
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert row[-3:] == (
            success_result if row.fetch_id < 7 else (expected, None, None)
        )
    assert (shared_file_row.outcome, shared_file_row.final_url, rows[0].final_url) == (
        "imported",
        "",
        None,
    )

    (tmp_path / "saved here" / "pages" / "damaged").write_bytes(TEXT.encode())
    stored_html = dict(
        read_table(spark, root, "fetched_pages").select("fetch_id", "html").collect()
    )
    assert stored_html == {
        fetch_id: case[3] for fetch_id, case in enumerate(cases[:7])
    } | {11: None, 20: ""}
    assert run_import()[7].outcome == "imported"
    store = TableStore(spark, root)
    assert sorted(
        row.fetch_id for row in store.read("fetched_pages").collect()
    ) == sorted([*stored_html, 7])
    quarantined = [(case[0], case[3]) for case in cases[7:]] + [
        ("stray", "unlisted"),
        ("void", "unlisted"),
    ]
    assert_same_rows(
        store.read(QUARANTINED_FILES).select("file_name", "reason").collect(),
        quarantined,
    )
    assert [row.line for row in store.read(BROKEN_LINES).collect()] == ["{cut"]


def test_large_manifest_selects_distributed_reader(spark, tmp_path, monkeypatch):
    saved_dir = save(tmp_path, [entry(1, "page")], {"page": b""})
    assert isinstance(open_saved_crawl(spark, saved_dir), BinaryFileCrawl)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    assert isinstance(open_saved_crawl(spark, saved_dir), DistributedCrawl)


@pytest.mark.parametrize("reader", [BinaryFileCrawl, DistributedCrawl])
def test_empty_crawl_imports_no_rows(spark, awkward_dir, tmp_path, reader):
    crawl = reader(spark, save(tmp_path, [], {}))
    assert import_saved_crawl(
        spark, crawl, read_table(spark, awkward_dir, "feeds")
    ).isEmpty()
