"""Allow or block URLs using a small set of host and path rules and a blocklist of any size.

The blocklist is loaded into a size-bounded blocked Bloom filter, which rules out most URLs during the scan.
Only possible hits, including about 0.1% of unlisted URLs, are shuffled into a hash join with the blocklist,
which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.bloom import BITS_PER_KEY, split_by_membership
from homeledger.llm.corpus import lower_ascii
from homeledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters that only identify the traffic source.
_TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class Rule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to rows with a ``url``.

    The longest matching rule takes precedence, with ties going to a block rule. If no rule matches, a URL is
    blocked when its canonical form matches that of a ``url`` in ``blocklist``.

    A URL that is null or lacks ``://`` has an empty host and path and never matches the blocklist. Long URLs are
    never truncated. Each input row produces one output row, so duplicates are preserved and empty input produces
    empty output. An empty blocklist blocks nothing. Existing columns with any of the six output names are
    replaced, and all others are passed through.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(F.col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    keyed = pages.select(
        canonical_url(F.col("url")).alias("canonical_url"), F.struct("*").alias("page")
    )
    misses, possible_hits = split_by_membership(
        keyed, blocked_urls, "canonical_url", bits_per_url
    )
    unlisted = misses.withColumn("listed", F.lit(False))
    joined = possible_hits.join(
        blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash"),
        "canonical_url",
        "left",
    )
    verified = joined.withColumn("listed", F.col("listed").isNotNull())

    host = url_host(F.col("page.url"))
    path = url_path(F.col("page.url"))
    classified = (
        unlisted.union(verified)
        .withColumns({"host": host, "path": path})
        .withColumn("fit", _longest_matching_rule(rules))
    )
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.name"),
        "verdict": F.coalesce(
            "fit.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
        ),
        "canonical_url": F.col("canonical_url"),
        "listed": F.col("listed"),
    }
    passthrough_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    return classified.select(
        [
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        ]
    )


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dots and slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    params = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base_url = F.concat(host, F.rtrim(url_path(url), F.lit("/")))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        )
    return best_match
