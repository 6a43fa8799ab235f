"""Near-duplicate clustering: circulant MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Buckets are never expanded into all pairs, and bucket size is not capped.

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared only with the bucket's leader. A bucket is resolved if all its members
   end up in one connected component, as happens for near-duplicate clusters of any size.
3. The remaining buckets, typically texts that share boilerplate, are resolved exactly with prefix and
   positional filtering (Xiao et al., 2008). Nodes are paired only if they are in different components,
   share one of their rarest shingles, and have enough shingles after it to meet the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from fraudsieve.llm.batches import map_batches
from fraudsieve.llm.components import connected_components
from fraudsieve.llm.frames import (
    KEY_TYPE,
    broadcast_if_few,
    row_key,
    stored,
    replicate_rows,
)
from fraudsieve.llm.minhash import MinHash
from fraudsieve.llm.words import text_bytes
from fraudsieve.operators.skew import salted_join


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and the member ``count`` for each member of a ``bucket`` with multiple members."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = stored(entries.groupBy("bucket").count().filter(col("count") > 1))
    return stored(salted_join(entries, shared_buckets, "bucket", counts=shared_buckets))


def _generate_leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each bucket's leader ``a`` with every other member ``b`` that passes the size filter.

    The leader is the member whose buckets have the largest total member count. When a text has many
    edited copies, this is usually the original, which is similar to all of them.
    """
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    leaders = scored.groupBy("bucket").agg(
        F.max(struct("company", "node", "size")).alias("leader")
    )
    pairs = salted_join(members.drop("count"), leaders, "bucket").filter(
        col("node") != col("leader.node")
    )
    candidates = pairs.filter(
        100 * least("size", "leader.size") >= percent * greatest("size", "leader.size")
    )
    return candidates.select(
        col("leader.node").alias("a"), col("node").alias("b")
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        is_match = minhash.linked(batch["text_a"], batch["text_b"])
        return {side: batch[side].filter(is_match) for side in "ab"}

    pairs = with_texts = stored(pairs)
    for side in "ba":
        side_texts = texts.select(
            col("node").alias(side), col("text").alias(f"text_{side}")
        )
        with_texts = salted_join(
            with_texts, side_texts, side, counts=pairs.groupBy(side).count()
        )
    return map_batches(with_texts, verify_batch, "a long, b long", "text_a")


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component, adding the row ``count`` per key."""
    spans_components = F.min("component") < F.max("component")
    key_stats = df.groupBy(key).agg(
        count("*").alias("count"), spans_components.alias("spans")
    )
    shared_keys = stored(key_stats.filter("spans").drop("spans"))
    return salted_join(df, shared_keys, key, counts=shared_keys)


def _get_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest it shares with a match in another component.

    ``left`` counts the shingle and the node's more frequent shingles, giving an upper bound on the overlap.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = [
            minhash.shingle_hashes(text) for text in batch["text"].to_pylist()
        ]
        node_cols = {
            name: np.repeat(batch[name], batch["size"])
            for name in ("node", "size", "component")
        }
        return {"shingle": np.concatenate(shingle_sets).view(np.int64), **node_cols}

    shingles = map_batches(
        texts, explode_shingles, "shingle long, node long, size long, component long"
    )
    window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = _filter_cross_component_keys(shingles, "shingle").withColumn(
        "left", row_number().over(window).cast("long")
    )
    return stored(
        ranked.filter(100 * col("left") >= minhash.percent * col("size")).drop("count")
    )


def _generate_prefix_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that pass the prefix and positional filters, with the smaller set as ``a``."""
    # A match requires (100 + percent) * overlap >= percent * (size_a + size_b), which bounds the other set's size.
    max_match_size = floor((100 + percent) * col("left") / percent) - col("size")
    larger = prefixes.select(
        "shingle", "component", "node", "size", max_match_size.alias("reach")
    )
    smaller = larger.filter(col("reach") >= col("size")).select(
        struct("shingle", "component").alias("cell"),
        col("node").alias("a"),
        col("size").alias("a_size"),
        col("reach").alias("a_reach"),
    )
    size_filter = (col("a_size") <= least("size", "reach")) & (
        col("size") <= col("a_reach")
    )

    # Join against per-component aggregates first to avoid generating pairs within a component.
    cell_bounds = smaller.groupBy("cell").agg(
        F.min("a_size").alias("a_size"), F.max("a_reach").alias("a_reach")
    )
    joined = salted_join(
        larger, cell_bounds.withColumn("shingle", col("cell.shingle")), "shingle"
    )
    probes = joined.filter((col("component") != col("cell.component")) & size_filter)
    pairs = salted_join(
        stored(probes.select("cell", col("node").alias("b"), "size", "reach")),
        smaller,
        "cell",
    )
    is_ordered = (col("a_size") < col("size")) | (col("a") < col("b"))
    return pairs.filter(size_filter & is_ordered).select("a", "b").distinct()


def _find_duplicate_components(
    nodes: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``component``, ``digest`` and ``first_id`` of each ``node`` that shares a bucket."""
    members = _get_bucket_members(nodes)
    candidates = stored(
        nodes.drop("buckets").join(members.select("node").distinct(), "node")
    )
    candidate_docs = docs.select(row_key(), text_bytes()).join(
        broadcast_if_few(candidates), "key"
    )
    texts = stored(candidate_docs.select("node", "size", "text").distinct())

    initial_labels = connected_components(
        _verify_candidate_pairs(
            _generate_leader_pairs(members, minhash.percent), texts, minhash
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(initial_labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )

    unresolved = _filter_cross_component_keys(
        with_component(members.select("bucket", "node")), "bucket"
    )
    prefixes = _get_prefix_shingles(
        stored(texts.join(unresolved.select("node", "component").distinct(), "node")),
        minhash,
    )
    prefix_edges = _verify_candidate_pairs(
        _generate_prefix_pairs(prefixes, minhash.percent), texts, minhash
    )
    labels = connected_components(
        prefix_edges.union(initial_labels.select("component", "node"))
    )
    return labels.join(candidates.select("node", "digest", "first_id"), "node")


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of the near-duplicate graph.

    The result has ``doc_id``, ``n_shingles`` (the shingle set size), ``component_id`` (the smallest
    ID in the component), ``kept`` (whether the row has that ID) and the row's ``key``.

    Null texts and texts without words have no shingles and never match. Long texts are not truncated,
    and the threshold is inclusive. Rows that share an ID are each clustered by their own text, so
    duplicate rows get the same result. ``component_id`` is null only if every member's ID is null.
    Empty input produces empty output, and other columns are ignored.
    """
    sketches = stored(
        map_batches(
            docs.select(row_key(), text_bytes()),
            lambda batch: {"key": batch["key"], **minhash.describe(batch["text"])},
            f"key {KEY_TYPE}, size long, digest binary, buckets array<long>",
        )
    )
    nodes = stored(
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            count("*").alias("count"),
            F.min("key.doc_id").alias("first_id"),
            *(first(column).alias(column) for column in ("key", "size", "buckets")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labels = stored(_find_duplicate_components(nodes, docs, minhash))
    component_ids = labels.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    linked_digests = salted_join(labels, component_ids, "component").select(
        "digest", "linked_id"
    )
    labelled_nodes = nodes.join(linked_digests, "digest", "left").select(
        "digest", "linked_id", "first_id"
    )

    component_id = coalesce("linked_id", "first_id", "key.doc_id")
    return salted_join(
        sketches.drop("buckets"), labelled_nodes, "digest", "left", nodes
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one copy of each row that ``find_near_duplicates`` keeps, preserving all columns."""
    return replicate_rows(
        docs,
        find_near_duplicates(docs, minhash),
        row_key(),
        F.max(col("kept").cast("long")),
    )
