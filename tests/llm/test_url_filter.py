"""Tests for URL rules, canonicalization and the blocklist. All URLs are synthetic."""

import pytest

from homeledger.llm import bloom
from homeledger.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.corpora import CLASHING_COLUMNS, has_native_plan

RULES = [
    Rule(BLOCK, "test", "/"),
    Rule(ALLOW, "good.test", "/en/"),
    Rule(BLOCK, "a.good.test", "/e"),
]
LONG_PATH = "/" + "x/" * 200_000


@pytest.fixture
def urls(table):
    return lambda *values: table("blocked_urls", [(url,) for url in values])


def test_longest_matching_rule_takes_precedence_over_blocklist(urls):
    expected = {
        "http://bad.test/": ("bad.test", "/", "test/", BLOCK),
        "http://bad.test": ("bad.test", "", None, ALLOW),
        "http://bad.test?x=/": ("bad.test", "", None, ALLOW),
        "HTTP://WWW.Good.TEST/en/Page?q#f": (
            "www.good.test",
            "/en/Page",
            "good.test/en/",
            ALLOW,
        ),
        "http://good.test/en/listed": (
            "good.test",
            "/en/listed",
            "good.test/en/",
            ALLOW,
        ),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", BLOCK),
        "http://nogood.test/en/": ("nogood.test", "/en/", "test/", BLOCK),
        "http://a.good.test/en/": ("a.good.test", "/en/", "a.good.test/e", BLOCK),
        "x://ÄB.example/a\n?u=http://bad.test/": ("Äb.example", "/a\n", None, ALLOW),
        f"http://long.example{LONG_PATH}": ("long.example", LONG_PATH, None, BLOCK),
        f"http://long.example{LONG_PATH}y": (
            "long.example",
            f"{LONG_PATH}y",
            None,
            ALLOW,
        ),
        "bad.test/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = urls(
        "http://good.test/en/listed",
        f"http://long.example{LONG_PATH}",
        None,
        "",
        "bad.test/",
    )
    classified = classify_urls(urls(*expected), blocklist, RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified.collect()
    } == expected
    assert has_native_plan(classified)


def test_blocklist_matches_on_canonical_url(urls):
    equivalent = [
        "https://WWW.Site.example:443/a/?y=2&x=1",
        "http://me@site.example./a?x=1&utm_source=feed&y=2#top",
    ]
    different = [
        "http://site.example/A?x=1&y=2",
        "http://site.example:8080/a?x=1&y=2",
        "http://site.example/a?x=1",
    ]
    classified = classify_urls(
        urls(*equivalent, *different), urls("http://site.example/a?x=1&y=2")
    ).collect()
    assert {row.url for row in classified if row.verdict == BLOCK} == set(equivalent)
    assert {row.canonical_url for row in classified if row.listed} == {
        "site.example/a?x=1&y=2"
    }


@pytest.mark.parametrize(
    ("bits_per_url", "broadcast_blocks"), [(16, 10**6), (0.5, 10**6), (16, 0)]
)
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    urls, monkeypatch, bits_per_url, broadcast_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", broadcast_blocks)
    pages = [f"http://site.example/{i}" for i in range(6_000)]
    classified = classify_urls(
        urls(*pages), urls(*pages[::3], *pages[::6]), bits_per_url=bits_per_url
    ).collect()
    assert len(classified) == len(pages) and {
        row.url for row in classified if row.listed
    } == set(pages[::3])


def test_preserves_duplicate_rows_and_extra_columns(urls):
    pages = urls("http://a.example/", "http://a.example/").withColumnRenamed(
        "words", "verdict"
    )
    first, second = classify_urls(pages, urls("http://a.example")).collect()
    assert first == second and first.verdict == BLOCK
    expected = {name: name for name in CLASHING_COLUMNS if name != "words"} | {
        "rule": None
    }
    assert {name: first[name] for name in expected} == expected


def test_empty_tables(urls):
    assert classify_urls(urls(), urls("http://a.example/"), RULES).isEmpty()
    assert classify_urls(urls("http://a.example/"), urls()).first().verdict == ALLOW
