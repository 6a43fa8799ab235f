"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a target word count and is first repeated for as many full epochs as fit. To fill the remainder,
each document gets a sort key: an exponential variate divided by its quality weight. Documents are selected in
key order while their running total fits within the remainder. Running totals are computed over range partitions,
so neither source size nor the number of sources is limited. Planning a mix does not shuffle any text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudsieve.llm.frames import row_key, stored, replicate_rows
from fraudsieve.llm.words import SYMBOL_PATTERN, WORD_PATTERN, text_or_empty
from fraudsieve.operators.ordering import number_rows, running_totals
from fraudsieve.operators.skew import salted_join

# A mapping of source to weight (unlisted sources get 0), or a sequence of weights cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def prose_quality() -> Column:
    """Return a quality weight that is 1 for plain prose and falls to 0.5 at one markup symbol per 100 bytes."""
    text = text_or_empty()
    return 1 / (
        1
        + 100
        * regexp_count(text, lit(SYMBOL_PATTERN)).cast("long")
        / (octet_length(text) + 1)
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            when(source_col.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = number_rows(sources, [], [source_col.asc_nulls_last()], "place")
    cycle = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", cycle[((col("place") - 1) % len(weights)).cast("int")]
    ).drop("place")


def _allocate_source_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing what a source cannot supply within ``max_epochs``.

    Uses water-filling: each source gets its weight times a common level, capped at its limit. Sources
    saturate in order of limit / weight. Each source yields a candidate level by assuming that only earlier
    sources saturate. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    limit = col("source_size") * max_epochs
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    helper_cols = {"limit": limit, "fills_at": limit / col("weight"), "all": lit(0)}
    active_sources = sources.filter(col("weight") > 0).withColumns(helper_cols)
    cumulative = running_totals(
        active_sources, ["all"], ["fills_at", "origin"], ["limit", "weight"]
    )
    remaining_budget = budget - (col("running_limit") - col("limit"))
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "origin", "source_size", least(limit, level * col("weight")).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` for a mix of ``share`` times the corpus word count.

    A sequence of weights is cycled over the sources in code point order. ``quality`` is a per-document
    sampling weight and defaults to ``prose_quality``. Documents are never split, and the last is included
    only if it brings its source closer to the target, so the error is at most half a document. Sampling
    hashes each row with ``seed``, so results are deterministic regardless of partitioning.

    The result has ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (words selected), ``copies``, ``source`` and the row's ``key``.

    Null is a separate source and sorts last. Null and empty texts have size 0 and are never selected;
    long texts are not truncated. Rows with null, zero or negative quality are sampled last. Duplicate
    rows and null IDs are counted separately, and ties are broken by ID. Empty input produces empty
    output, and other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights, no negative weight or share, and at least one epoch"
        )
    quality = (prose_quality() if quality is None else quality).cast("double")
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 12) + 0.5
    ) / 2**52
    doc_stats = stored(
        docs.select(
            row_key("source"),
            # Wrap the source in a struct to get a null-safe join and grouping key.
            struct(col("source").cast("string").alias("source")).alias("origin"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            try_divide(
                -log(uniform), greatest(nanvl(quality, lit(0.0)), lit(0.0))
            ).alias("draw"),
        )
    )
    sources = stored(
        doc_stats.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("count")
        )
    )
    targets = _allocate_source_budgets(
        _assign_source_weights(sources, weights), share, max_epochs
    )

    cumulative = running_totals(
        doc_stats, ["origin"], [asc_nulls_last("draw"), "key"], ["size"]
    )
    full_epochs = floor(col("target") / col("source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("running_size") - col("size") / 2 <= remainder
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return salted_join(cumulative, targets, "origin", counts=sources).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of ``docs`` as specified by ``plan``, preserving all columns."""
    return replicate_rows(docs, plan, row_key("source"), F.sum("copies"))
