"""The HTML scraping jobs match an independent reference implementation."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from homeledger.functions.selectors import Field, every
from homeledger.operators.pages import parse_pages
from homeledger.operators.portals import LAYOUTS_BY_KIND
from homeledger.plans import scraping
from homeledger.plans.failed_pages import quarantine_pages
from homeledger.plans.quarantine import BROKEN_LINES, FAILED_PAGES, REJECTED_PAGES
from homeledger.reports.hosts import photo_hosts
from homeledger.reports.polls import search_gaps
from homeledger.reports.polls_sql import SEARCH_GAPS
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table
from tests.support.awkward import FEEDS, JULY
from tests.support.slow_warehouse import SlowWarehouse
from tests.support.tables import assert_matches_sql, write_tables

AD_URL = "https://a.example/ad"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def slow(data_dir):
    return SlowWarehouse(data_dir).read_pages()


@pytest.mark.parametrize("portal", ["a", "b", "c"])
def test_page_texts(spark, data_dir, slow, portal):
    texts_df = getattr(scraping, f"page_texts_{portal}")(spark, data_dir)
    expected = slow.select(
        f"FROM cleaned_pages WHERE platform = 'portal_{portal}'", texts_df.columns
    )
    assert assert_matches_sql(texts_df, *expected) > 0


@pytest.mark.parametrize("portal", ["a", "b", "c"])
def test_scrape_portal_writes_records_and_rejected_pages(
    spark, data_dir, slow, tmp_path, portal
):
    records_df = getattr(scraping, f"scrape_portal_{portal}")(
        spark, data_dir, str(tmp_path)
    )
    portal_filter = f"platform = 'portal_{portal}'"
    assert (
        assert_matches_sql(
            records_df, slow.database, f"FROM page_records WHERE {portal_filter}"
        )
        > 0
    )
    assert_matches_sql(
        TableStore(spark, str(tmp_path))
        .read(REJECTED_PAGES)
        .select("fetch_id", "reason"),
        slow.database,
        f"""SELECT fetch_id, reason FROM followed_pages WHERE {portal_filter} AND reason IS NOT NULL
            UNION ALL
            SELECT fetch_id, 'fetch_failed' FROM pages SEMI JOIN sightings USING (feed_id, url)
            WHERE {portal_filter} AND kind = 'detail' AND (html IS NULL OR fetch_error IS NOT NULL)""",
    )


def test_harvest_links(spark, data_dir, slow):
    expected = """
        SELECT feed_id, url, platform, deal_type, property_type, count(*) AS pages,
               min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
        FROM sightings JOIN feeds USING (feed_id) GROUP BY ALL"""
    assert (
        assert_matches_sql(
            scraping.harvest_links(spark, data_dir), slow.database, expected
        )
        > 0
    )


def test_fetch_backlog(spark, data_dir, slow):
    expected = """
        SELECT feed_id, url, first_seen, count(fetch_id) AS attempts, max(fetched_at) AS last_attempt_at,
               last(fetch_error ORDER BY fetched_at, fetch_id) AS last_error
        FROM (SELECT feed_id, url, min(fetched_at) AS first_seen FROM sightings GROUP BY ALL)
        LEFT JOIN (FROM pages WHERE kind = 'detail') USING (feed_id, url)
        GROUP BY 1, 2, 3 HAVING NOT bool_or(html IS NOT NULL AND fetch_error IS NULL)"""
    assert (
        assert_matches_sql(
            scraping.fetch_backlog(spark, data_dir), slow.database, expected
        )
        > 0
    )


def test_probe_status(spark, data_dir, slow):
    assert_matches_sql(
        scraping.probe_status(spark, data_dir), slow.database, "FROM probes"
    )
    assert len(slow.run("SELECT DISTINCT state FROM probes").fetchall()) == 4


def test_scrape_counts(spark, data_dir, slow):
    expected = """
        SELECT feed_id,
            (SELECT count(*) FROM pages p WHERE p.feed_id = feeds.feed_id AND kind = 'search'
             AND html IS NOT NULL AND fetch_error IS NULL) AS search_pages,
            count(url) AS links, count(url) - count(fetch_id) AS unfetched, count(reason) AS rejected,
            count(fetch_id) - count(reason) AS records
        FROM feeds LEFT JOIN (SELECT DISTINCT feed_id, url FROM sightings) USING (feed_id)
        LEFT JOIN followed_pages USING (feed_id, url) GROUP BY feed_id"""
    assert_matches_sql(scraping.scrape_counts(spark, data_dir), slow.database, expected)


def test_quarantine_lists_failed_pages_with_recovery_time(spark, data_dir, slow):
    expected = """
        WITH judged AS (
            SELECT p.*, CASE WHEN p.fetch_error IS NOT NULL THEN 'fetch_failed' WHEN html IS NULL THEN 'no_html'
                             WHEN coalesce(p.platform, '') NOT SIMILAR TO 'portal_[abc]' THEN 'unknown_feed'
                             ELSE c.reason END AS reason
            FROM pages p LEFT JOIN cleaned_pages c USING (fetch_id))
        SELECT fetch_id, platform, kind, url, fetched_at, reason, fetch_error,
               (SELECT min(fetched_at) FROM judged
                WHERE kind = j.kind AND url = j.url AND fetched_at > j.fetched_at AND reason IS NULL) AS recovered_at
        FROM judged j WHERE reason IS NOT NULL"""
    assert (
        assert_matches_sql(quarantine_pages(spark, data_dir), slow.database, expected)
        > 0
    )


def test_later_crawl_adds_to_quarantine_and_records_recoveries(spark, tmp_path):
    def run_quarantine(crawl_name, *fetches):
        pages = [
            (fetch_id, 1, "search", "s", "s", html, None, JULY.replace(day=day))
            for fetch_id, html, day in fetches
        ]
        data_dir = write_tables(tmp_path / crawl_name, feeds=FEEDS, fetched_pages=pages)
        failed_pages = quarantine_pages(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        return {
            row.fetch_id: row.recovered_at and row.recovered_at.day
            for row in failed_pages
        }

    assert run_quarantine("first", (1, None, 1), (2, "", 1)) == {1: None}
    assert run_quarantine("second", (3, "", 2), (4, None, 3)) == {1: 2, 4: None}


def test_photo_hosts(spark, data_dir, slow):
    expected = """
        SELECT platform, lower(regexp_extract(src, '^https?://([^/?#]*)', 1)) AS host,
               count(DISTINCT url) AS ads, count(DISTINCT src) AS images,
               count(DISTINCT src) FILTER (CASE platform
                   WHEN 'portal_a' THEN contains(src, 'img.adcdn.example/f/')
                   WHEN 'portal_b' THEN is_usual OR contains(src, 'alt.example')
                   ELSE is_usual OR contains(src, 'pix.homecdn.example') END) AS kept,
               count(DISTINCT src) FILTER (is_usual) AS kept_by_default
        FROM (SELECT *, src LIKE if(platform = 'portal_b', '%homecdn.example%gallery-main%', '%img.adcdn.example%')
              AS is_usual FROM (SELECT platform, url, unnest(image_srcs) AS src FROM cleaned_pages))
        WHERE src <> '' GROUP BY 1, 2"""
    assert assert_matches_sql(photo_hosts(spark, data_dir), slow.database, expected) > 0


def write_sample_pages(target_dir, prefix):
    """Write a synthetic portal A page of each kind with `prefix` prepended, plus an unprefixed search page."""
    bodies = {
        "search": '<a class="css-1tqlkj0" href="/ad">',
        "detail": '<h3 class="css-j7prh4">500 €</h3>',
        "recheck": '<p data-cy="500-page">gone</p>',
    }
    pages = [
        (i, 1, kind, AD_URL, AD_URL, prefix + bodies[kind], None, JULY)
        for i, kind in enumerate(bodies)
    ]
    plain_search = (9, 1, "search", "s", "s", bodies["search"], None, JULY)
    return write_tables(target_dir, feeds=FEEDS, fetched_pages=[*pages, plain_search])


def test_svg_scripts_and_oversized_character_references_do_not_break_parsing(
    spark, tmp_path
):
    script = (
        '<script><!-- <script></script><a class="css-1tqlkj0" href="/no"> --></script>'
    )
    data_dir = write_sample_pages(
        tmp_path,
        f'<svg><title/></svg>{script}<p class="css-odhutu">&#{"7" * 4_400};</p>',
    )
    assert [
        (row.url, row.pages)
        for row in scraping.harvest_links(spark, data_dir).collect()
    ] == [(AD_URL, 2)]
    texts = scraping.page_texts_a(spark, data_dir).first()
    assert (texts.price_text, texts.lines) == ("500 €", ["\ufffd"])
    assert scraping.probe_status(spark, data_dir).first().state == "gone"


def test_misnested_markup_does_not_change_price_or_close_ad(spark, tmp_path):
    # Synthetic pages with deliberately malformed markup around the price element.
    prices = {
        "<b>{}125</b> 000 €{}": 125_000,
        "{}<td>500{}<p>2025</p>": 500,
        "<form>{}125</form> 000{}": 125_000,
    }
    hidden = '<template><template></template><p data-cy="500-page">x</p><a class="css-1tqlkj0" href="/no"></template>'
    prices[hidden + "{}500{}"] = 500
    tags = {
        "recheck": ("<div data-testid=ad-price-container>", "</div>"),
        "detail": ("<h3 class=css-j7prh4>", "</h3>"),
    }
    cases = [(kind, html.format(*tags[kind])) for kind in tags for html in prices]
    cases.append(("search", hidden + '<a class="css-1tqlkj0" href="/ad">'))
    pages = [
        (fetch_id, 1, kind, AD_URL, AD_URL, html, None, JULY)
        for fetch_id, (kind, html) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, feeds=FEEDS, fetched_pages=pages)

    probes = sorted(scraping.probe_status(spark, data_dir).collect())
    assert [(row.state, row.observed_price) for row in probes] == [
        ("priced", price) for price in prices.values()
    ]
    texts = sorted(scraping.page_texts_a(spark, data_dir).collect())
    assert [row.price_text for row in texts] == ["125 000 €", "500", "125 000", "500"]
    assert [row.url for row in scraping.harvest_links(spark, data_dir).collect()] == [
        AD_URL
    ]


def test_probe_handles_implicitly_closed_table_elements_and_inactive_marker_on_body(
    spark, tmp_path
):
    # Synthetic pages; the HTML tables are deliberately malformed.
    feed_id_by_platform = {platform: feed_id for feed_id, platform, *_ in FEEDS}
    cases = [
        (
            "portal_a",
            "<table><caption><div data-testid=ad-price-container>500<tr><td>2025",
        ),
        ("portal_b", "<table aria-label=price><td>500</tr><table><td>2025"),
        (
            "portal_c",
            "<body data-cy=redirectedFromInactiveAd><strong data-cy=adPageHeaderPrice>500",
        ),
    ]
    pages = [
        (
            fetch_id,
            feed_id_by_platform[platform],
            "recheck",
            AD_URL,
            AD_URL,
            html,
            None,
            JULY,
        )
        for fetch_id, (platform, html) in enumerate(cases)
    ]
    probes = sorted(
        scraping.probe_status(
            spark, write_tables(tmp_path, feeds=FEEDS, fetched_pages=pages)
        ).collect()
    )
    assert [(row.state, row.observed_price) for row in probes] == [
        ("priced", 500),
        ("priced", 500),
        ("gone", None),
    ]


def test_search_gaps(spark, data_dir, slow):
    assert (
        assert_matches_sql(search_gaps(spark, data_dir), slow.database, SEARCH_GAPS) > 0
    )


def test_promoted_ad_does_not_mask_search_gap(spark, tmp_path, tiny_tasks):
    def make_poll(fetch_id, feed_id, *ads, error=None):
        attributes = 'class="css-1tqlkj0" data-cy="listing-information-link"'
        html = "".join(
            f'<a {attributes} href="https://x.example/{ad}"></a>' for ad in ads
        )
        return (
            fetch_id,
            feed_id,
            "search",
            "s",
            "s",
            html,
            error,
            JULY + timedelta(minutes=fetch_id // 2),
        )

    first_ad_ids = [0, 1, 2, 3, 10, 11, 12, 13, 14, 3]
    pages = [
        make_poll(fetch_id, 1, "promoted", ad_id, ad_id + 1)
        for fetch_id, ad_id in enumerate(first_ad_ids)
    ]
    pages += [
        pages[1],
        make_poll(20, 1),
        make_poll(21, 1, 50, error="timeout"),
        make_poll(30, 2, "promoted"),
        make_poll(31, 2, "promoted"),
    ]
    rows = sorted(
        search_gaps(
            spark, write_tables(tmp_path, feeds=FEEDS, fetched_pages=pages)
        ).collect()
    )
    assert [row.fetch_id for row in rows if row.gap] == [4, 9]
    assert [row.new_links for row in rows] == [3, 1, 1, 1, 2, 1, 1, 1, 1, 0, 1, 0]
    assert [row.shared_links for row in rows] == [0, 1, 1, 1, 0, 1, 1, 1, 1, 0, 0, 1]


def test_parser_exception_quarantines_page_with_error(spark, tmp_path, monkeypatch):
    failing_field = Field([every("blink")], lambda page, element: 1 / 0)
    for layouts in LAYOUTS_BY_KIND.values():
        monkeypatch.setitem(layouts["portal_a"], "made_up", failing_field)
    data_dir = write_sample_pages(tmp_path / "data", "<blink>")
    root = str(tmp_path / "out")
    assert scraping.probe_status(spark, data_dir).first().state == "error"
    assert scraping.scrape_portal_a(spark, data_dir, root).isEmpty()
    quarantine_pages(spark, data_dir, root)
    for table, fetch_ids in ((REJECTED_PAGES, [0, 1]), (FAILED_PAGES, [0, 1, 2])):
        rows = (
            TableStore(spark, root)
            .read(table)
            .select("fetch_id", "reason", "read_error")
            .collect()
        )
        assert sorted(rows) == [
            (i, "unreadable", "ZeroDivisionError: division by zero") for i in fetch_ids
        ]


def test_import_page_dump_quarantines_invalid_lines_verbatim(
    spark, awkward_dir, tmp_path
):
    # Synthetic dump with deliberately corrupt lines.
    html = "ă\r\n\N{LINE SEPARATOR}"
    page = {
        "fetch_id": 1,
        "feed_id": 2,
        "kind": "detail",
        "url": "u",
        "final_url": "",
        "html": html,
    }
    valid = json.dumps(
        page | {"fetched_at": "2025-07-01T03:30:00.000001"}, ensure_ascii=False
    )
    invalid = {
        valid[:-1]: "malformed",
        valid.replace(": 1,", ': "one",'): "malformed",
        json.dumps(page): "incomplete",
    }
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "pages.jsonl").write_text(
        "\n".join([valid, *invalid, valid]), encoding="utf-8"
    )

    feeds_df = read_table(spark, awkward_dir, "feeds")
    [imported] = scraping.import_page_dump(
        spark, str(tmp_path / "dump"), feeds_df, str(tmp_path / "out")
    ).collect()

    assert (imported.final_url, imported.fetch_error, imported.platform) == (
        "",
        None,
        "portal_b",
    )
    assert imported.fetched_at.isoformat() == "2025-07-01T03:30:00.000001"
    assert {
        row.html
        for row in read_table(spark, str(tmp_path / "out"), "fetched_pages").collect()
    } == {page["html"]}
    quarantine_df = TableStore(spark, str(tmp_path / "out")).read(BROKEN_LINES)
    assert {row.line: row.reason for row in quarantine_df.collect()} == invalid


def test_parse_pages_bounds_results_held_in_memory_per_task(spark):
    class TrackedResult(dict):
        held = 0

        def __del__(self):
            type(self).held -= 1

    def extract_fields(kind, platform, page):
        TrackedResult.held += 1
        return TrackedResult(
            held=TrackedResult.held, number=int(page.texts(page.root)[0])
        )

    # Synthetic 20 kB pages, each containing its own ID. Every seventh page has null HTML.
    html = F.when(
        F.col("id") % 7 > 0, F.concat(F.lit("<p>"), "id", F.lit("<p>" + "x" * 20_000))
    )
    pages_df = spark.range(0, 1_000, 1, 1).withColumns(
        {"kind": F.lit("detail"), "platform": F.lit("a"), "html": html}
    )
    rows = parse_pages(pages_df, extract_fields, "held int, number bigint").collect()
    assert [(row.id, row.number) for row in rows] == [
        (n, n if n % 7 else None) for n in range(1_000)
    ]
    assert max(row.held or 0 for row in rows) < 50
