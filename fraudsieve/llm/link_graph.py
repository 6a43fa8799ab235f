"""Host link graph with TrustRank and Anti-TrustRank propagation (Gyöngyi et al., 2004; Krishnan and Raj, 2006)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from fraudsieve.llm.frames import stored
from fraudsieve.llm.words import lower_ascii
from fraudsieve.operators.skew import salted_join

DAMPING = 0.85
ITERATIONS = 20

_EDGES_PER_SALT_BUCKET = 10_000
_CHECKPOINT_INTERVAL = 5
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Captures the parent domain of a host with three or more labels. Numeric IP addresses do not match.
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.(.+\.[a-z][^.]*)$"


def extract_host_edges(pages: DataFrame, domain_links: bool = True) -> DataFrame:
    """Return distinct edges from each page's ``host`` to the other ``target`` hosts linked in its ``html``.

    ``domain_links`` adds edges in both directions between a host and its parent domain, treating them as
    one site. Disable it for crawls where unrelated sites share a parent domain, such as ``co.uk``.
    """
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    edges = pages.select("host", explode(targets).alias("target")).withColumn(
        "target", lower_ascii(col("target"))
    )
    if domain_links:
        parent_edges = pages.select(
            "host", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("target")
        )
        edges = edges.union(parent_edges).union(parent_edges.select("target", "host"))
    return edges.filter(
        (col("host") != "") & (col("target") != "") & (col("host") != col("target"))
    ).distinct()


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build transition probabilities (``share``) for both random walks, salting high-degree hosts by ``lane``."""

    def make_state(walk: str, host_col: str, alias: str):
        return struct(lit(walk).alias("walk"), col(host_col).alias("host")).alias(alias)

    forward = edges.select(
        make_state("trust", "host", "at"), make_state("trust", "target", "to")
    )
    steps = forward.union(
        edges.select(
            make_state("distrust", "target", "at"), make_state("distrust", "host", "to")
        )
    )
    salt = pmod(xxhash64("to"), ceil(col("count") / _EDGES_PER_SALT_BUCKET))
    with_out_degree = salted_join(steps, steps.groupBy("at").count(), "at")
    return with_out_degree.select(
        "at", salt.alias("lane"), "to", (1 / col("count")).alias("share")
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either walk, using personalized PageRank.

    ``edges`` holds distinct (``host``, ``target``) pairs and ``seeds`` distinct (``host``, ``trusted``) pairs.
    Trust propagates forward from trusted seeds and distrust backward from the other seeds, so a host is
    penalized for linking to a bad host. Walks restart from their seeds at dangling nodes.
    Each score sums to 1 over all hosts, or to 0 if it has no seeds.
    """
    transitions = stored(_build_transitions(stored(edges)))
    salt_buckets = stored(transitions.select("at", "lane").distinct())
    walk = when(col("trusted"), "trust").otherwise("distrust")
    restarts = ranks = stored(
        seeds.select(
            struct(walk.alias("walk"), "host").alias("at"), lit(1.0).alias("rank")
        )
    )

    for iteration in range(1, iterations + 1):
        outgoing = ranks.join(salt_buckets, "at").join(transitions, ["at", "lane"])
        contributions = outgoing.select("to", damping * col("rank") * col("share"))
        ranks = (
            restarts.union(contributions).groupBy("at").agg(F.sum("rank").alias("rank"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = stored(ranks)

    # Redistributing dangling-node rank to the seeds would only scale ranks uniformly, so normalize once here.
    totals = dict(ranks.groupBy("at.walk").sum("rank").collect())
    scores = (
        F.sum(
            when(col("at.walk") == name, col("rank") / totals.get(name, 1.0)).otherwise(
                0.0
            )
        ).alias(name)
        for name in ("trust", "distrust")
    )
    return ranks.groupBy("at.host").agg(*scores)
