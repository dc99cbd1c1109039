"""Unit tests for the HTML parser. All markup is synthetic, and most of it is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.functions.markup import Page
from homeledger.functions.selectors import (
    ANY_TAG,
    Field,
    attribute,
    every,
    has_class,
    is_label,
    packed_text,
    spaced_text,
    whole_text,
)
from homeledger.operators.portals import DETAIL_PAGE, PORTAL_B


def marked(html, extractor=whole_text):
    return Field([every(ANY_TAG, has_class("x"))], extractor).values(Page(html))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P\n CLASS='a x'>one</P><p class=x>two", ["one", "two"]),
        ('<p class="x">one<p class="x">two<div>three</div>', ["one", "two"]),
        ('<ul><li class="x">a<ul><li>b</ul>c<li class="x">d</ul>e', ["abc", "d"]),
        ('<table><tr><td class="x">a<td class="x">b<tr><td>c</table>', ["a", "b"]),
        ('<a class="x">one<a class="x">two</a>', ["one", "two"]),
        ('<h3 class="x">one</h2>two', ["one"]),
        ('<div class="x">a<span>b</div>c', ["ab"]),
        ('<span class="x">a<div>b</span>c</div>', ["abc"]),
        ('<div class="x"/>inside</div>', ["inside"]),
        ('<div class="x">a<svg><path class="x"/>b</svg></div>', ["ab", ""]),
        ('<div class="x">a</body></html>b', ["ab"]),
        ('<script>"<p class="x">no</p></scripts>"</SCRIPT ><p class="x">yes', ["yes"]),
        (
            '<!-- <p class="x">no --><!--><p class="x">yes<!-- never closed </p><p class="x">no',
            ["yes"],
        ),
        ('<p class="x">a<script>b</script><style>c</style>d', ["ad"]),
        ('<title><p class="x">no</title><textarea><p class="x">no</textarea>', []),
        (
            '<p title="a > b" class="x">1 < 2 &lt;3&nbsp;&#x219;&euro;\xa0',
            ["1 < 2 <3\xa0ș€"],
        ),
        ('<p class="x">cut<a class="x" href="/of', ["cut"]),
        (
            '<p class="x-y"></p><p data-class="x"></p><p class="y" class="x"></p><p class="&#120;">yes',
            ["yes"],
        ),
        ('<p class="x">a\r\nb\rc', ["a\nb\nc"]),
        ("", []),
        (
            '<svg><title/><style/></svg><math><mspace class="x"/>a</math><p class="x">yes',
            ["", "yes"],
        ),
        ('<p class="x">a<svg><title>icon</svg>b', ["ab"]),
        ('<svg><div class="x"/>left the drawing', ["left the drawing"]),
        ('<title/><p class="x">no</title><p class="x">yes', ["yes"]),
        (
            '<script><!-- <script></script><p class="x">no --></script><p class="x">yes',
            ["yes"],
        ),
        (
            '<script><!-- </script><p class="x">yes<script><!--><script></script> too',
            ["yes too"],
        ),
        (
            '<noframes><p class="x"></noframes><noembed><p class="x"></noembed><xmp><p class="x"></xmp>',
            [],
        ),
        ('<b><div class="x">125</b> 000</div>1', ["125 000"]),
        ('<font><u><div class="x"><p>1</font>2</u>3</p>4</div>5', ["1234"]),
        ('<b class="x">a<div>b<p>c</b>d</p></div>e', ["a", "b", "c"]),
        ('<i><span class="x">a<div>b<span class="x">c</i>d</div>e', ["a", "c"]),
        ('<a><div class="x">a<a>b</a>c</div>d', ["abc"]),
        ('<b class="x"><table><td>a</b>b</table>c</b>d', ["abc"]),
        ('<b><div class="x">' + "<p><button>" * 9 + "a</b>b</div>c", ["ab"]),
        ('<div class="x"><td>500</div><p>2025</p>', ["500"]),
        ('<div class="x"><caption><tr><th class="x">500</th>0</div>1', ["5000"]),
        ('<form><div class="x">125</form> 000</div>1', ["125 000"]),
        ('<form class="x"><div>a</form>b</div>c', ["ab"]),
        ('<form><p class="x">a</form>b', ["a"]),
        ('<span class="x"><form><i>a</form>b</span>c', ["ab"]),
        ('<form class="x">a<form class="x">b</form>c', ["ab"]),
        (
            '<template><template></template><p class="x">no</p></template><p class="x">yes',
            ["yes"],
        ),
        (
            '<p class="x">a<template></p><!-- </template> --><script>"<template>"</script>b</template>c',
            ["ac"],
        ),
        ('<p class="x">a</template>b<template>c', ["ab"]),
        ('<table><div class="x">500<tr><td>2025', ["500"]),
        ('<table><tr><div class="x">500<td>2025', ["500"]),
        ('<table><caption><div class="x">500<tr><td>2025', ["500"]),
        ('<table><td><div class="x">500<caption>2025', ["500"]),
        ('<table><td><div class="x">500</tr>2025', ["500"]),
        ('<table><thead class="x"><tr><th>500<tbody><tr><td>2025', ["500"]),
        ('<table class="x"><tr><td>500</tr><table><tr><td>2025', ["500"]),
        (
            '<table><td class="x">125<table><tr><td> 000</table> €<td>2025',
            ["125 000 €"],
        ),
        ('<button class="x">500<button>2025', ["500"]),
        ('<select><option class="x">500<option>2025</select>', ["500"]),
        ('<p><button class="x">125</p> 000</button>1', ["125 000"]),
        (
            '<html lang=ro><head class="x"></head><p>a<body class="x">b<body class="y">',
            ["ab"],
        ),
        ('<image class="x">a<keygen class="x">b', ["", ""]),
    ],
)
def test_parsing_matches_browser_behaviour(html, texts):
    assert marked(html) == texts


@pytest.mark.parametrize("depth", [127, 128, 10_000])
def test_end_tag_closes_its_element_at_any_nesting_depth(depth):
    assert marked('<div class="x">' + "<span>" * depth + "500</div><p>2025</p>") == [
        "500"
    ]


def test_out_of_range_character_references_are_replaced():
    too_large, padded = "&#" + "9" * 4_400 + ";", "&#" + "0" * 4_400 + "65;"
    html = f'<a class="x {too_large}" href="{too_large}">a{too_large}b{padded}'
    assert (marked(html), marked(html, attribute("href"))) == (
        ["a\ufffdbA"],
        ["\ufffd"],
    )


def test_text_extractors_differ_in_whitespace_handling():
    html = '<p class="x"> 12 <!-- --> 500 <b> € </b> a</i> b </p>'
    assert marked(html, whole_text) == ["12  500  €  a b"]
    assert marked(html, packed_text) == ["12500€a b"]
    assert marked(html, spaced_text) == ["12 500 € a b"]


def test_extracts_attribute_values():
    html = '<a class=x href="?a&region=1&copy=2&amp;b&#38;c"></a><a class=x href></a><a class=x></a><a href=/u class=x>'
    assert marked(html, attribute("href")) == ["?a&region=1&copy=2&b&c", "", "/u"]


def test_label_must_contain_only_a_single_text_node():
    html = "<span><i></i>Etaj 1</span><span>Etaj<!-- --> 2</span><span>ETAJ 3</span><span><b>etaj 4</b></span>"
    assert Field([every("span", is_label("Etaj"))]).values(Page(html)) == [
        "ETAJ 3",
        "etaj 4",
    ]


def test_label_without_container_returns_no_value():
    page = Page('<span>Etaj</span><span class="font-semibold">3</span>')
    assert DETAIL_PAGE[PORTAL_B]["floor_text"].values(page) == []


MARKUP_FRAGMENTS = [
    "<",
    ">",
    "</",
    "/>",
    "<!--",
    "-->",
    "=",
    '"',
    "'",
    " ",
    "&",
    "&#",
    "p",
    "div",
    "li",
    "script",
    "svg",
    "1",
]
MARKUP_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in ("a", "b", "div", "form", "p", "td", "template")
]
MARKUP_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in ("body", "button", "caption", "col", "table", "tr")
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=60).map("".join))
def test_parser_does_not_raise_on_fuzzed_input(html):
    page = Page(html)
    for fields in DETAIL_PAGE.values():
        assert all(field.values(page) == [] for field in fields.values())


PATHOLOGICAL_MARKUP = [
    *[
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "<b></i>",
        "<b><li></li>",
        "<g/>",
    ],
    *["<script><!--<script>-", "<svg><title>", "<span><div></span>", "<p><table><b>"],
    *["<table><td>", "<table><form><tr></form>", "<body a>", "<button><object>"],
]


@pytest.mark.parametrize("piece", PATHOLOGICAL_MARKUP)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 50_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "pieces",
    [("<b>", "<div>", "</b>"), ("<i><span>", "<p>", "</i>"), ("<form><i>", "</form>")],
)
def test_deeply_misnested_markup_parses_in_linear_time(pieces):
    start_time = time.process_time()
    Page("".join(piece * 30_000 for piece in pieces))
    assert time.process_time() - start_time < 10
