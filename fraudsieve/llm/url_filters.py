"""URL filters: apply explicit allow/block rules, and classify unmatched URLs by link graph trust propagation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    when,
)

from fraudsieve.llm.frames import stored
from fraudsieve.llm.link_graph import (
    DAMPING,
    ITERATIONS,
    extract_host_edges,
    propagate_trust,
)
from fraudsieve.llm.words import lower_ascii, text_or_empty
from fraudsieve.operators.skew import salted_join

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Floating-point summation order is non-deterministic, so scores within this factor are treated as equal.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a lower-case host, or any of its subdomains, whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host followed by the path, e.g. ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 1.0,
    domain_links: bool = True,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust``.

    The longest matching rule applies; ties prefer the longer host, then the block rule. A host is a trusted
    seed if the rules allow most of its pages, and a blocked seed if they block most. An unmatched URL
    is blocked if its host's distrust exceeds both its trust and ``threshold`` divided by the number of
    hosts with pages. Ties and hosts unreachable from any seed are allowed.

    A null URL, or one without ``://``, has an empty host and path and is excluded from the graph. Null HTML has
    no links, and long HTML is not truncated. Duplicate rows and null ids are preserved, while duplicate
    links count once. Empty input yields empty output, and other columns are ignored.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        col("page_id").cast("long"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        "html",
    )
    best_match = _longest_matching_rule(rules)
    rule_results = stored(
        parsed.select(
            "page_id",
            "host",
            "path",
            best_match[0].alias("rule"),
            best_match[1].alias("ruling"),
        )
    )

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling") == verdict) > count("*")

    agg_exprs = [
        count("*").alias("count"),
        has_majority("allow").alias("trusted"),
        has_majority("block").alias("blocked"),
    ]
    host_stats = stored(rule_results.groupBy("host").agg(*agg_exprs))
    valid_hosts = host_stats.filter(col("host") != "")
    seeds = valid_hosts.filter(col("trusted") | col("blocked"))
    scores = propagate_trust(
        extract_host_edges(parsed, domain_links), seeds, damping, iterations
    )

    distrust_cutoff = greatest("trust", lit(threshold / max(valid_hosts.count(), 1)))
    graph_verdict = when(
        col("distrust") > distrust_cutoff * _ROUNDING_TOLERANCE_FACTOR, "block"
    ).otherwise("allow")
    scored = salted_join(rule_results, scores, "host", "left", host_stats).fillna(
        0.0, ["trust", "distrust"]
    )
    verdict = coalesce("ruling", graph_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
