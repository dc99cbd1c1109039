"""HTML selectors for each portal and page kind. Update this file when a portal changes its markup."""

from homeledger.functions.selectors import (
    ANY_TAG,
    Field,
    attribute,
    class_matches,
    with_fallback,
    closest_ancestor,
    every,
    first,
    has,
    has_class,
    is_label,
    lacks_class,
    contains_text,
    packed_text,
    spaced_text,
)

PORTAL_A, PORTAL_B, PORTAL_C = PORTALS = ("portal_a", "portal_b", "portal_c")

# The fields to extract, keyed by platform.
Layouts = dict[str, dict[str, Field]]


def _field_by_label(pattern: str) -> Field:
    path = [
        first("span", is_label(pattern)),
        closest_ancestor("div"),
        first("span", has_class("font-semibold")),
    ]
    return Field(path, packed_text)


# The tags, classes and attributes below come from the portals' own markup.
SEARCH_PAGE: Layouts = {
    PORTAL_A: {
        "hrefs": Field([every("a", has_class("css-1tqlkj0"))], attribute("href"))
    },
    PORTAL_B: {
        "hrefs": Field(
            [every("a", has("data-cy", "listing-information-link"))], attribute("href")
        )
    },
    PORTAL_C: {
        "hrefs": Field(
            [every("a", has("data-cy", "listing-item-link"))], attribute("href")
        )
    },
}

DETAIL_PAGE: Layouts = {
    PORTAL_A: {
        "city_text": Field([first("p", has_class("css-1g5nan"))]),
        "county_text": Field([first("p", has_class("css-3cz5o2"), skip=1)]),
        "crumbs": Field(
            [
                first("ol", has_class("css-xv75xi")),
                every("li", has_class("css-7dfllt")),
                first("a", has_class("css-tyi2d1")),
            ],
            packed_text,
        ),
        "lines": Field([every("p", has_class("css-odhutu"))]),
        "rooms_text": Field([first("p", has_class("css-13x8d99"))]),
        "price_text": Field([first("h3", has_class("css-j7prh4"))]),
        "image_srcs": Field(
            [
                every("div", has("data-testid", "ad-photo")),
                first("img", has("data-testid", "swiper-image-lazy")),
            ],
            attribute("src"),
        ),
    },
    PORTAL_B: {
        "crumbs": Field(
            [first("nav", has("data-cy", "breadcrumbs")), every("a")], packed_text
        ),
        "lines": Field(
            [
                first("section", has("data-cy", "listing-amenities-excerpt-component")),
                every("span", has_class("text-md")),
            ],
            packed_text,
        ),
        "area_texts": Field(
            [
                with_fallback(
                    first("span", is_label(r"Suprafe|Sup\.")),
                    first("span", contains_text("utila")),
                ),
                with_fallback(
                    closest_ancestor("div", has_class("swiper-item")),
                    closest_ancestor("div"),
                ),
                first("span", contains_text("mp")),
            ],
            packed_text,
        ),
        "floor_text": _field_by_label("Etaj"),
        "year_text": _field_by_label("An constr."),
        "rooms_text": _field_by_label("Nr. cam."),
        "price_text": Field([first("div", has("aria-label", "price"))]),
        "image_srcs": Field(
            [
                first("div", class_matches(r"gallery\b")),
                every("img", lacks_class("object-cover")),
            ],
            attribute("src"),
        ),
    },
    PORTAL_C: {
        "address_text": Field(
            [first("a", has("data-sentry-source-file", "MapLink.tsx"))], packed_text
        ),
        "area_texts": Field(
            [every("div", class_matches("e178zspo0|css-1okys8k"))], spaced_text
        ),
        "lines": Field(
            [
                with_fallback(
                    every("div", has("data-sentry-element", "ItemGridContainer")),
                    every("div", class_matches("css-1xw0jqp|efdvw050")),
                )
            ],
            spaced_text,
        ),
        "description": Field(
            [
                with_fallback(
                    first("div", has("data-cy", "ad_description")),
                    first("div", has_class("css-fl29zg")),
                )
            ],
            spaced_text,
        ),
        "price_text": Field(
            [first("strong", has("data-cy", "adPageHeaderPrice"))], packed_text
        ),
        "image_srcs": Field(
            [
                first("div", has("data-cy", "mosaic-gallery-main-view")),
                every("img", class_matches("el1rdii3")),
            ],
            attribute("src"),
        ),
    },
}

RECHECK_PAGE: Layouts = {
    PORTAL_A: {
        "gone_notice": Field([first("p", has("data-cy", "500-page"))]),
        "price_text": Field(
            [first(ANY_TAG, has("data-testid", "ad-price-container"))], packed_text
        ),
    },
    PORTAL_B: {
        "price_text": Field([first(ANY_TAG, has("aria-label", "price"))], packed_text)
    },
    PORTAL_C: {
        "gone_notice": Field(
            [first(ANY_TAG, has("data-cy", "redirectedFromInactiveAd"))]
        ),
        "price_text": DETAIL_PAGE[PORTAL_C]["price_text"],
    },
}

LAYOUTS_BY_KIND = {
    "search": SEARCH_PAGE,
    "detail": DETAIL_PAGE,
    "recheck": RECHECK_PAGE,
}
