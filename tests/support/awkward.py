"""Small randomized tables covering the edge cases that the declared constraints allow.

All texts, places, URLs and pages are synthetic test data, and many are intentionally malformed.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from html import escape

FEEDS = [
    (1, "portal_a", "https://a.example", "https://a.example/s", None, None),
    (2, "portal_b", "https://b.example", "https://b.example/s", "vanzare", None),
    (
        3,
        "portal_b",
        "https://b.example",
        "https://b.example/r",
        "inchiriere",
        "Ignorat",
    ),
    (
        4,
        "portal_c",
        "https://c.example",
        "https://c.example/s",
        "vanzare",
        "Apartament",
    ),
    (5, "portal_c", "https://c.example", "https://c.example/r", None, "Casa"),
    (6, "portal_x", "https://x.example", "https://x.example/s", "vanzare", "Casa"),
]
PLATFORMS = {feed[0]: feed[1] for feed in FEEDS}
FEED_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 99, None]
JULY = datetime(2025, 7, 1)

CITY_TEXTS = [
    "Zăvoi,",
    "Zăvoi",
    " Valea\xa0 Lungă ",
    "Sectorul 3",
    "București, Titan",
    "Țepu",
    " , ",
    "",
    None,
]
COUNTY_TEXTS = [
    "Județul Olt",
    "Olt",
    "Argeş\n",
    "București - Ilfov",
    "Judetul București",
    "Judetul",
    "",
    None,
]
BREADCRUMBS = [
    *[
        "Start",
        "Apartamente de vanzare",
        "Case de inchiriat",
        "CASE - Inchiriere",
        "Terenuri",
        "vânzare",
    ],
    *["apartamente si case", "2 camere - Sectorul 3", "٣ camere", "", None],
]
ATTRIBUTES = [
    *[
        "Suprafata utila: 54,5 m²",
        "Suprafata utila: 0070",
        "Suprafata utila 2: 99999999999",
        "Etaj: Parter",
    ],
    *[
        "Etaj:\xa03:4\n",
        "Etaj:",
        "An constructie: Din 2000",
        "Compartimentare:  Circular",
        "Camere: 4",
        "Firma",
    ],
    *["etaj: 9", "Camere", None],
]
MALFORMED_ATTRIBUTES = [
    "Suprafata utila 5: mare",
    "Suprafata utila 54",
    "Etaj 3",
    "An constructie",
    "Compartimentare",
]
CELLS = [
    *[
        "Etaj: 03/8",
        "Etaj: MANSARDĂ",
        "PARTER, 2 camere",
        "etaj: -",
        "Demisol 1999",
        "Anul construcției: 19850",
    ],
    *[
        "An construcție: 0999",
        "an construcție: 20, 3 camere",
        "Numărul de camere: 02",
        "camere: multe",
        "Lift",
    ],
    *["Tip: SEMIDECOMANDAT", "necircular", None],
]
AREAS = [
    "1.200 m²",
    "54.75 MP",
    "0 m²",
    "Suprafata",
    "Suprafata 1\xa0050,5m2",
    "12.3456 mp",
    "9999999999 m²",
    None,
]
PRICES = [
    *[
        "125.000 €",
        "1.250,50 EUR",
        "450.5 €",
        "3.000.000.000 lei",
        "de la 89\xa0500",
        "-1234.567",
        "98 000 €",
    ],
    *["12.3456", "0 €", "Preț la cerere", "9" * 20, None],
]
IMAGE_SOURCES = [
    *[
        "https://img.adcdn.example/1.jpg",
        "https://img.adcdn.example/2;s=1.jpg",
        "https://IMG.adcdn.example/3",
    ],
    *[
        "https://homecdn.example/gallery-main/1",
        "https://gallery-main/homecdn.example",
        "/logo.svg",
        "",
        None,
    ],
]


def compute_fingerprint(record: dict) -> str:
    diacritics_map = str.maketrans("ăâîșțşţĂÂÎȘȚŞŢ", "aaiststAAISTST")
    fields = (
        "city",
        "county",
        "property_type",
        "area_m2",
        "floor",
        "rooms",
        "build_period",
        "deal_type",
    )
    values = ["" if record.get(name) is None else str(record[name]) for name in fields]
    return hashlib.sha256(
        "\x1f".join(
            v.translate(diacritics_map).strip(" ").lower() for v in values
        ).encode()
    ).hexdigest()


def _render_each(template: str, *texts: str | None) -> str:
    return "".join(template.format(escape(text)) for text in texts if text is not None)


def render_detail_page(platform: str | None, ad: dict) -> str:
    """Render an ad_texts row as a detail page in the platform's markup."""
    breadcrumbs, lines, areas, image_sources = (
        ad.get(name) or [] for name in ("crumbs", "lines", "area_texts", "image_srcs")
    )
    if platform == "portal_b":
        fields_by_label = {
            "ETAJ": "floor_text",
            "An constr.": "year_text",
            "Nr. cam.": "rooms_text",
        }
        parts = [
            f'<nav data-cy="breadcrumbs"><a> <i></i> </a>{_render_each("<a>\n{} </a>", *breadcrumbs)}</nav>',
            '<div class="gallerybar"><img src="bar"></div><div class="x main-gallery">',
            _render_each('<img src="{}">', *image_sources)
            + '<img class="object-cover" src="cover"><img></div>',
            _render_each('<div aria-label="price"> {} </div>', ad.get("price_text")),
            _render_each(
                '<div class="swiper-item"><div><span>Sup. utilă</span></div><span>{}</span></div>',
                *areas,
            ),
            *[
                _render_each(
                    f'<div><span>{label}</span><span class="a font-semibold">{{}}</span></div>',
                    ad.get(name),
                )
                for label, name in fields_by_label.items()
            ],
            '<section data-cy="listing-amenities-excerpt-component">',
            _render_each('<div><span class="text-md">{}</span></div>', *lines)
            + "</section>",
        ]
    elif platform == "portal_c":
        cell_tag = (
            '<div data-sentry-element="ItemGridContainer">'
            if len(lines) != 2
            else '<div class="a efdvw0501">'
        )
        parts = [
            '<div data-cy="mosaic-gallery-main-view">',
            _render_each('<img class="x-el1rdii3" src="{}"/>', *image_sources)
            + "</div>",
            _render_each(
                '<strong data-cy="adPageHeaderPrice">{}<!-- --> </strong>',
                ad.get("price_text"),
            ),
            _render_each(
                "<a data-sentry-source-file=MapLink.tsx>{}</a>", ad.get("address_text")
            ),
            _render_each('<div class="css-1okys8k"><p>{}</p> </div>', *areas),
            _render_each(cell_tag + "<p>{}<br> </div>", *lines),
            _render_each(
                '<div class="css-fl29zg">Vând<br>{}</div>', ad.get("description")
            ),
        ]
    else:
        parts = [
            '<ol class="css-xv75xi">',
            _render_each(
                '<li class="css-7dfllt"><a class="css-tyi2d1"> {}</a>', *breadcrumbs
            ),
            '<li class="css-7dfllt">Anunț</ol>',
            _render_each(
                '<div data-testid="ad-photo"><img data-testid="swiper-image-lazy" src="{}"></div>',
                *image_sources,
            ),
            _render_each("<H3 CLASS='css-j7prh4'>{}</H3>", ad.get("price_text")),
            "<div>" + _render_each('<p class="css-odhutu mic">\n{}', *lines) + "</div>",
            _render_each('<p class="css-13x8d99">{}</p>', ad.get("rooms_text")),
            '<section><p class="css-3cz5o2">Localitate</p>',
            _render_each('<p class="css-1g5nan">{}</p>', ad.get("city_text")),
            _render_each('<p class="css-3cz5o2">{}</p>', ad.get("county_text"))
            + "</section>",
        ]
    decoy_price = '<h3 class="css-j7prh4" aria-label="price">1</h3>'
    return f"<!DOCTYPE html><html><script>let a=`{decoy_price}`</script><body><!--{decoy_price}--><main>{''.join(parts)}</main>"


class _EdgeCaseGenerator(random.Random):
    def some(self, population, max_size):
        return (
            None
            if self.random() < 0.05
            else self.choices(population, k=self.randint(0, max_size))
        )

    def moment(self, days):
        return JULY + timedelta(
            days=self.randrange(days), hours=self.choice([0, 0, 9, 23.999])
        )

    def past_day(self):
        return date(2024, 11, 25) + timedelta(
            days=self.choice([*range(0, 215, 6), 5, 36, 67])
        )

    def url(self):
        return (
            f"https://a.example/ad/{0 if self.random() < 0.3 else self.randrange(70)}"
        )

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def ad(self, platform):
        city = self.choice(CITY_TEXTS)
        county = self.choice(COUNTY_TEXTS)
        breadcrumbs = [
            "Acasă",
            "",
            self.choice(["Garsoniere", " Vile", "Hale"]),
            county,
            None,
            city,
            "Zona",
        ]
        lines = self.some(
            ATTRIBUTES * 4 + MALFORMED_ATTRIBUTES if platform == "portal_a" else CELLS,
            5,
        )
        return {
            "crumbs": (
                breadcrumbs[: self.choice([1, 3, 4, 7, 7, 7, 7])]
                if platform == "portal_b"
                else self.some(BREADCRUMBS, 5)
            ),
            "city_text": city,
            "county_text": county,
            "address_text": self.choice(
                [
                    f"Str. Lungă, Sector 2 , {city},{county or ''}",
                    f"{city}, {county}",
                    county,
                ]
            ),
            "lines": lines,
            "area_texts": self.some(AREAS, 3),
            "floor_text": self.choice(
                ["007 / 8", "Parter / 4", "mansarda", "Ultimul", "9" * 25, None]
            ),
            "year_text": self.choice(
                ["1976", "1977 / 2021", "cca. 1990", "2000", "199", None]
            ),
            "rooms_text": self.choice(
                ["Camere: 3", "Camere:", "Camere 3", " 02\xa0", "02+", "", *[None] * 9]
            ),
            "description": self.choice(
                [
                    "semi-decomandat",
                    "x" * 9000 + " NEdecomandat, circular",
                    "Luminos",
                    None,
                ]
            ),
            "price_text": self.choice(PRICES),
            "image_srcs": self.some(IMAGE_SOURCES, 6),
        }

    def home(self):
        return {
            "county": self.choice(
                [
                    "Olt",
                    "Olt",
                    " OLT ",
                    "Argeș",
                    "arges",
                    "bistrița-năsăud",
                    "Bucuresti",
                ]
            ),
            "city": self.choice(
                [
                    "Zavoi",
                    "Zavoi",
                    "zăvoi ",
                    "Zavoiu",
                    "Zvöi",
                    "valea-de JOS",
                    "Valea Lunga",
                    "3a",
                ]
            ),
            "property_type": self.choice(
                ["Apartamente", "Apartamente", "Teren intravilan", "Spații", None]
            ),
            "area_m2": self.choice([50, 50, 52, 48, 70, 0, None]),
            "floor": self.choice(["PARTER", "Parter ", "2", "", None]),
            "rooms": self.choice(["2", "", None]),
            "build_period": self.choice(["2000+", "", "Din 2000", None]),
            "deal_type": self.choice(["vanzare", "inchiriere", "Vanzare", None]),
        }

    def offer(self, home):
        return home | {
            "url": self.url(),
            "build_year": self.choice(["2001", None]),
            "layout": self.choice(["Decomandat", "decomandat ", None]),
            "price": self.choice([100, 200, 95, 5_000_000_000]),
            "platform": self.choice(["portal_a", "portal_b", "portal_c"]),
            "image_urls": self.choice(["", "a", "a;b", "a;;a", ";", "b; c;a"]),
        }

    def record(self, record_id, home):
        edge_cases = [
            *[
                {"county": None},
                {"county": "\xa0\t"},
                {"city": ""},
                {"price": None},
                {"price": 0},
                {"price": -5},
            ],
            *[
                {"city": "ă" * 255},
                {"city": "ă" * 256},
                {"image_urls": "x" * 4001},
                {"platform": "p" * 51},
            ],
            *[{"platform": "Portal_Z", "area_m2": 1}],
        ]
        metadata = {
            "record_id": record_id,
            "feed_id": self.randint(1, 3),
            "scraped_on": self.moment(5).date(),
        }
        return (
            self.offer(home)
            | metadata
            | (self.choice(edge_cases) if self.random() < 0.2 else {})
        )

    def page(self, fetch_id):
        feed_id = self.choice(FEED_IDS)
        kind = self.choice(["search", "detail", "detail", "detail", "recheck"])
        base_url = f"https://{PLATFORMS.get(feed_id, 'portal_a')[-1]}.example"
        url = self.url() if kind == "recheck" else f"{base_url}/ad/{self.randrange(70)}"
        if kind == "search":
            attrs = [
                'class="x css-1tqlkj0"',
                "data-cy='listing-information-link'",
                "DATA-CY=listing-item-link",
            ]
            hrefs = [f'href="/ad/{self.randrange(60)}"' for _ in range(5)]
            hrefs += [
                'href="/ad/0"',
                f'href="{base_url}/ad/0"',
                'href=""',
                "",
                'href="/AD/1?a=1&amp;b=2"',
            ]
            html = "".join(
                f"<a {attr} {href}>Vezi</a>"
                for attr in attrs
                for href in self.sample(hrefs, 7)
            )
        elif kind == "detail":
            html = render_detail_page(
                PLATFORMS.get(feed_id), self.ad(PLATFORMS.get(feed_id))
            )
        else:
            notices = [
                '<p data-cy="500-page"></p>',
                '<b data-cy="redirectedFromInactiveAd"></b>',
                *[""] * 6,
            ]
            price = self.choice(["100 €", "2<i> 0</i>0 €", "95", "0", "la cerere"])
            attrs = 'data-testid="ad-price-container" aria-label="price" data-cy="adPageHeaderPrice"'
            html = f"{self.choice(notices)}<strong {attrs}>{price}</strong>"
        truncate_at = html.index(">", self.randrange(len(html))) + 1
        return {
            "fetch_id": fetch_id,
            "feed_id": feed_id,
            "kind": kind,
            "url": url,
            "final_url": self.choice([*[url] * 6, url + "/", "", None]),
            "html": self.choice([*[html] * 14, html[:truncate_at], "", None]),
            "fetch_error": self.choice([*[None] * 14, "timeout", ""]),
            "fetched_at": self.moment(3)
            + timedelta(microseconds=self.choice([0, 123_456])),
        }

    def listing(self, listing_id, fingerprints):
        return {
            "listing_id": listing_id,
            "locality_id": self.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),
            "property_type_id": self.choice([1, 1, 1, 1, 2, 3, 11, 40, None]),
            "deal_type_id": self.choice([11, 11, 11, 12, 12, 41, None]),
            "build_period_id": self.choice([21, 42, None]),
            "layout_id": self.choice([31, 43, None]),
            "area_m2": self.choice(
                [
                    50,
                    50,
                    50,
                    50,
                    self.randint(40, 60),
                    self.randint(40, 60),
                    2**31 - 1,
                    -1,
                    None,
                ]
            ),
            "floor": self.choice(["0", "3", None]),
            "price": self.choice(
                [100, 100, 200, 95, self.randint(1, 900), 2**53 + 1, 0, -3]
            ),
            "published_on": self.choice([self.past_day()] * 9 + [None]),
            "fingerprint": self.choice(
                [fingerprints[0], *self.sample(fingerprints, 8), None]
            ),
        }

    def period(self, history_id):
        valid_from = self.past_day()
        valid_to = self.choice(
            [
                None,
                None,
                *[valid_from + timedelta(days) for days in (0, -3, 6, 6, 40, 400)],
            ]
        )
        listing_id = 5 if self.random() < 0.3 else self.randint(1, 230)
        status = self.choice([*["activ"] * 5, *["modificat"] * 3, "inactiv", "ACTIV"])
        return (
            history_id,
            listing_id,
            self.choice([100, 100, 200, 95, 150, 0, -1]),
            status,
            valid_from,
            valid_to,
        )


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _EdgeCaseGenerator(seed)
    homes = list(
        {
            compute_fingerprint(home): home for home in (rng.home() for _ in range(170))
        }.values()
    )
    records = [
        rng.record(record_id, homes[-1] if rng.random() < 0.3 else rng.choice(homes))
        for record_id in range(300)
    ]
    # The catch-all property type first appears in the middle of the scrape date range.
    other_type_record = rng.offer(homes[1]) | {
        "property_type": "Hale",
        "record_id": 300,
        "feed_id": 1,
    }
    records.append(other_type_record | {"scraped_on": date(2025, 7, 3)})
    raw_listings = [
        rng.offer(home)
        | {
            "fingerprint": compute_fingerprint(home),
            "scraped_on": rng.past_day(),
            "processed": rng.random() < 0.5,
        }
        | rng.choice([{"url": None}, {"platform": None}, *[{}] * 10])
        for home in homes[:110]
    ]
    ad_texts = [
        rng.ad(PLATFORMS.get(feed_id))
        | {"text_id": text_id, "feed_id": feed_id, "url": rng.url(), "fetched_at": JULY}
        for text_id, feed_id in enumerate(rng.choices(FEED_IDS, k=900))
    ]
    prices = [100, 100, 200, 95, 96, 190, 0, -7, None]
    errors = [None, None, "timeout"]
    observations = [
        (check_id, rng.url(), rng.choice(prices), rng.choice(errors), rng.moment(6))
        for check_id in range(600)
    ]
    images = [
        (
            image_id,
            rng.choice([5, *rng.choices(range(1, 240), k=5)]),
            rng.choice(
                [
                    "a",
                    "b",
                    "",
                    *[f"photo{rng.randrange(150)}"] * 2,
                    f"logo{rng.randrange(6)}",
                ]
            ),
            rng.choice([0, 1, 2, None]),
        )
        for image_id in range(1, 400)
    ]
    return {
        "feeds": FEEDS,
        "fetched_pages": rng.with_copies(
            [rng.page(fetch_id) for fetch_id in range(600)]
        ),
        "ad_texts": rng.with_copies(ad_texts),
        "scraped_listings": rng.with_copies(records),
        "observations": rng.with_copies(observations),
        "raw_listings": raw_listings,
        "counties": [
            (1, "Olt"),
            (3, "Bucuresti"),
            (4, ""),
            (5, "unknown"),
            (6, "Țară/Nouă=" + "x" * 300),
        ],
        "localities": [
            *[
                (1, 1, "Zavoi"),
                (2, 1, "Zavoi"),
                (3, 1, "Valea Lunca"),
                (4, 3, "Zavoi"),
                (5, 4, "Gol"),
                (6, 5, "3"),
            ],
            *[(7, 6, "Departe"), (8, 7, "Zavoi")],
        ],
        "lookups": [
            *[
                (1, "property_type", "Apartament"),
                (2, "property_type", "Casa"),
                (3, "property_type", "all"),
            ],
            *[
                (11, "deal_type", "vanzare"),
                (12, "deal_type", "inchiriere"),
                (21, "build_period", "2000+"),
            ],
            *[(31, "layout", "Decomandat"), (32, "layout", "Altele")],
        ],
        "listings": [
            rng.listing(listing_id, [compute_fingerprint(home) for home in homes[:125]])
            for listing_id in range(1, 200)
        ],
        "listing_history": [
            rng.period(history_id) for history_id in rng.sample(range(1, 10**6), 450)
        ],
        "listing_images": images,
    }
