"""Reference parser for portal pages, built on the standard library's HTMLParser and ElementTree."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

_VOID_TAGS = {"img", "br", "hr", "meta"}
_PARAGRAPH_CLOSING_TAGS = {"p", "div", "section", "h3", "ol", "ul", "nav", "footer"}


class _TreeParser(HTMLParser):
    """Parse HTML into an element tree, storing each text node as a '#text' child."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("root")
        self.path, self.parents = [self.root], {}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        if (
            self.path[-1].tag == "p"
            and tag in _PARAGRAPH_CLOSING_TAGS
            or self.path[-1].tag == tag == "li"
        ):
            self.path.pop()
        element = SubElement(
            self.path[-1],
            tag,
            {name: value or "" for name, value in reversed(attributes)},
        )
        self.parents[element] = self.path[-1]
        if tag not in _VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def _find_all(scope, tag, predicate=lambda element: True):
    return (
        []
        if scope is None
        else [
            element
            for element in scope.iter(tag)
            if element is not scope and predicate(element)
        ]
    )


def _find_first(scope, tag, predicate=lambda element: True):
    return next(iter(_find_all(scope, tag, predicate)), None)


def _has_class(name):
    return lambda element: name in element.get("class", "").split()


def _class_matches(pattern):
    return lambda element: re.search(pattern, element.get("class", ""))


def _has_attribute(name, value):
    return lambda element: element.get(name) == value


def _get_text(element, separator=None):
    if element is None:
        return None
    if separator is None:
        return "".join(element.itertext()).strip()
    return separator.join(text.strip() for text in element.itertext() if text.strip())


def _get_image_sources(images):
    return [
        image.get("src")
        for image in images
        if image is not None and "src" in image.attrib
    ]


def _extract_portal_a_texts(tree):
    root = tree.root
    breadcrumb_items = _find_all(
        _find_first(root, "ol", _has_class("css-xv75xi")),
        "li",
        _has_class("css-7dfllt"),
    )
    breadcrumb_links = [
        _find_first(item, "a", _has_class("css-tyi2d1")) for item in breadcrumb_items
    ]
    slides = _find_all(root, "div", _has_attribute("data-testid", "ad-photo"))
    return {
        "city_text": _get_text(_find_first(root, "p", _has_class("css-1g5nan"))),
        "county_text": _get_text(
            [*_find_all(root, "p", _has_class("css-3cz5o2")), None, None][1]
        ),
        "crumbs": [
            _get_text(link, "") for link in breadcrumb_links if link is not None
        ],
        "lines": [
            _get_text(line) for line in _find_all(root, "p", _has_class("css-odhutu"))
        ],
        "rooms_text": _get_text(_find_first(root, "p", _has_class("css-13x8d99"))),
        "price_text": _get_text(_find_first(root, "h3", _has_class("css-j7prh4"))),
        "image_srcs": _get_image_sources(
            _find_first(
                slide, "img", _has_attribute("data-testid", "swiper-image-lazy")
            )
            for slide in slides
        ),
    }


def _extract_portal_b_texts(tree):
    def get_ancestor_divs(element):
        parent = tree.parents.get(element)
        return (
            []
            if parent is None
            else [parent] * (parent.tag == "div") + get_ancestor_divs(parent)
        )

    def find_label(pattern):
        return _find_first(
            root,
            "span",
            lambda span: len(span) == 1
            and re.search(pattern, span[0].text or "", re.I),
        )

    def get_value_by_label(pattern):
        return _get_text(
            _find_first(
                [*get_ancestor_divs(find_label(pattern)), None][0],
                "span",
                _has_class("font-semibold"),
            ),
            "",
        )

    root = tree.root
    area_label = find_label(r"suprafe|sup\.")
    if area_label is None:
        area_label = _find_first(
            root, "span", lambda span: "utila" in _get_text(span).lower()
        )
    ancestor_divs = get_ancestor_divs(area_label)
    area_container = [
        *filter(_has_class("swiper-item"), ancestor_divs),
        *ancestor_divs,
        None,
    ][0]
    breadcrumbs = [
        _get_text(link, "")
        for link in _find_all(
            _find_first(root, "nav", _has_attribute("data-cy", "breadcrumbs")), "a"
        )
    ]
    amenities = _find_first(
        root,
        "section",
        _has_attribute("data-cy", "listing-amenities-excerpt-component"),
    )
    gallery = _find_first(root, "div", _class_matches(r"gallery\b"))
    return {
        "crumbs": list(filter(None, breadcrumbs)),
        "lines": [
            _get_text(span, "")
            for span in _find_all(amenities, "span", _has_class("text-md"))
        ],
        "area_texts": [
            _get_text(span, "")
            for span in _find_all(area_container, "span")
            if "mp" in _get_text(span).lower()
        ][:1],
        "floor_text": get_value_by_label("etaj"),
        "year_text": get_value_by_label("an constr."),
        "rooms_text": get_value_by_label("nr. cam."),
        "price_text": _get_text(
            _find_first(root, "div", _has_attribute("aria-label", "price"))
        ),
        "image_srcs": _get_image_sources(
            image
            for image in _find_all(gallery, "img")
            if not _has_class("object-cover")(image)
        ),
    }


def _extract_portal_c_texts(tree):
    root = tree.root
    cells = _find_all(
        root, "div", _has_attribute("data-sentry-element", "ItemGridContainer")
    )
    descriptions = _find_all(
        root, "div", _has_attribute("data-cy", "ad_description")
    ) + _find_all(root, "div", _has_class("css-fl29zg"))
    gallery = _find_first(
        root, "div", _has_attribute("data-cy", "mosaic-gallery-main-view")
    )
    return {
        "address_text": _get_text(
            _find_first(
                root, "a", _has_attribute("data-sentry-source-file", "MapLink.tsx")
            ),
            "",
        ),
        "area_texts": [
            _get_text(cell, " ")
            for cell in _find_all(root, "div", _class_matches("e178zspo0|css-1okys8k"))
        ],
        "lines": [
            _get_text(cell, " ")
            for cell in cells
            or _find_all(root, "div", _class_matches("css-1xw0jqp|efdvw050"))
        ],
        "description": _get_text([*descriptions, None][0], " "),
        "price_text": _get_text(
            _find_first(root, "strong", _has_attribute("data-cy", "adPageHeaderPrice")),
            "",
        ),
        "image_srcs": _get_image_sources(
            _find_all(gallery, "img", _class_matches("el1rdii3"))
        ),
    }


def extract_detail_texts(platform, html):
    extractor = {
        "portal_a": _extract_portal_a_texts,
        "portal_b": _extract_portal_b_texts,
        "portal_c": _extract_portal_c_texts,
    }.get(platform)
    return extractor(_TreeParser(html)) if extractor else {}


def links(platform, base_url, html):
    is_listing = {
        "portal_a": _has_class("css-1tqlkj0"),
        "portal_b": _has_attribute("data-cy", "listing-information-link"),
        "portal_c": _has_attribute("data-cy", "listing-item-link"),
    }.get(platform, lambda element: False)
    hrefs = filter(
        None,
        (
            link.get("href")
            for link in _find_all(_TreeParser(html).root, "a", is_listing)
        ),
    )
    return {href if re.match("https?://", href) else base_url + href for href in hrefs}


def parse_recheck(platform, html, redirected):
    """Return the state and observed price of a recheck page. ``html`` is None if the fetch failed."""
    if html is None or platform not in ("portal_a", "portal_b", "portal_c"):
        return "error", None
    root = _TreeParser(html).root
    is_delisted, price_selector = {
        "portal_a": (
            _find_all(root, "p", _has_attribute("data-cy", "500-page")),
            ("*", "data-testid", "ad-price-container"),
        ),
        "portal_b": (redirected, ("*", "aria-label", "price")),
        "portal_c": (
            _find_all(root, "*", _has_attribute("data-cy", "redirectedFromInactiveAd")),
            ("strong", "data-cy", "adPageHeaderPrice"),
        ),
    }[platform]
    if is_delisted:
        return "gone", None
    price_text = (
        _get_text(
            _find_first(root, price_selector[0], _has_attribute(*price_selector[1:])),
            "",
        )
        or ""
    )
    price_match = re.search("[0-9]{1,3}([. \xa0][0-9]{3})+|[0-9]+", price_text)
    price = int(re.sub(r"\D", "", price_match[0])) if price_match else 0
    return ("priced", price) if 0 < price < 2**63 else ("unpriced", 0)
