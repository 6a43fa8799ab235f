"""Exact deduplication against a historical corpus, using a minimal perfect hash of its distinct digests.

Texts are equal if their bytes match after ASCII lowercasing. The index is a table of small shards. Each
holds a perfect hash whose slots store the full SHA-256 and the row key of the canonical document (``winner``).
Digests are shuffled to their shards, so the index is never broadcast or collected. Only the texts of
duplicates and their canonical documents are joined for byte-by-byte comparison.
"""

import hashlib
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fraudsieve.llm.batches import map_batches, ship_library, unpack_binary_array
from fraudsieve.llm.frames import (
    KEY_TYPE,
    broadcast_if_few,
    row_key,
    stored,
    replicate_rows,
)
from fraudsieve.llm.perfect_hash import PerfectHash
from fraudsieve.llm.words import lower_ascii, text_bytes, text_or_empty
from fraudsieve.operators.skew import salted_join
from fraudsieve.session import run_parallel_jobs
from fraudsieve.sources.scratch import new_scratch_folder
from fraudsieve.sources.tables import write_table

SHARD_DIGESTS = 2**14
LOOKUP_DIGESTS = 2**17

_SLOT = f"struct<digest: binary, winner: {KEY_TYPE}>"
_ARROW_SLOT = pa.struct(
    {
        "digest": pa.binary(),
        "winner": pa.struct({"doc_id": pa.int64(), "content": pa.int64()}),
    }
)
_SHARD_SCHEMA = (
    f"shard long, level_sizes array<long>, bits binary, slots array<{_SLOT}>"
)


def _digests(docs: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        digests = [
            hashlib.sha256(text.lower()).digest() for text in batch["text"].to_pylist()
        ]
        return {"key": batch["key"], "digest": pa.array(digests, pa.binary())}

    return map_batches(
        docs.select(row_key(), text_bytes()),
        hash_batch,
        f"key {KEY_TYPE}, digest binary",
    )


def _digest_bucket(num_buckets: int, name: str) -> Column:
    return pmod(xxhash64("digest", lit(name)), lit(num_buckets)).alias(name)


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return unpack_binary_array(digests)[0].view("<u8").reshape(-1, 4)


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(winners["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(digests)
    slots = (
        winners.select(["digest", "winner"])
        .take(np.argsort(perfect_hash.slots(digests)))
        .to_struct_array()
    )
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "slots": pa.ListArray.from_arrays(
                [0, len(slots)], slots.combine_chunks().cast(_ARROW_SLOT)
            ),
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the digests in ``asked`` and return the matching slots from the shard."""
    slots = shard["slots"].combine_chunks().flatten()
    if not len(asked) or not len(shard):
        return pa.Table.from_struct_array(slots[:0])
    digests = asked["digest"].combine_chunks()
    indices = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(_digests_to_uint64(digests))
    candidates = slots.take(np.maximum(indices, 0))
    return pa.Table.from_struct_array(
        candidates.filter(pc.equal(candidates.field("digest"), digests))
    )


@dataclass(frozen=True)
class DigestIndex:
    """A persisted, sharded digest index and the historical documents that its row keys reference."""

    shards: DataFrame
    history: DataFrame

    @classmethod
    def build(
        cls, history: DataFrame, path: str, shard_digests: int = SHARD_DIGESTS
    ) -> "DigestIndex":
        """Index the distinct texts of ``history`` at ``path``, keeping the largest ``doc_id`` for each text."""
        shard_count = max(ceil(history.count() / shard_digests), 1)
        winners = _digests(history).groupBy("digest").agg(F.max("key").alias("winner"))
        sharded = winners.select("*", _digest_bucket(shard_count, "shard"))
        shards = sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
        return cls(
            write_table(shards.withColumn("shard_count", lit(shard_count)), path),
            history,
        )

    @classmethod
    def load(cls, history: DataFrame, path: str) -> "DigestIndex":
        """Load an index previously built from ``history``."""
        return cls(history.sparkSession.read.parquet(path), history)

    def members(self, digests: DataFrame) -> DataFrame:
        """Look up a table of distinct digests and return ``digest`` and ``winner`` for those in the history."""
        ship_library(digests.sparkSession)
        metadata = self.shards.select("shard_count").first()
        shard_count = metadata.shard_count if metadata else 1
        # Split each shard's lookups across several tasks when the input is much larger than the history.
        num_parts = max(ceil(digests.count() / shard_count / LOOKUP_DIGESTS), 1)
        lookups = digests.select(
            "digest",
            _digest_bucket(shard_count, "shard"),
            _digest_bucket(num_parts, "part"),
        )
        replicas = self.shards.withColumn(
            "part", explode(sequence(lit(0), lit(num_parts - 1).cast("long")))
        )
        cogrouped = lookups.groupBy("shard", "part").cogroup(
            replicas.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_shard, _SLOT)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), text_or_empty().alias("text"))


def _find_digest_collisions(matched: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``key`` and lowercased ``text`` of rows whose text differs from their canonical document's.

    Duplicates and their canonical documents are fetched together in a single scan of ``texts``.
    """
    is_winner = col("key") == col("winner")
    text = col("text")
    original = col("original")
    lookup_key = explode(array("key", "winner")).alias("key")
    lookups = stored(matched.filter(~is_winner).select(lookup_key, "winner").distinct())
    fetched = stored(texts.join(broadcast_if_few(lookups), "key"))
    originals = (
        fetched.filter(is_winner).select("winner", text.alias("original")).distinct()
    )
    pairs = salted_join(
        fetched.filter(~is_winner),
        originals,
        "winner",
        "left",
        lookups.groupBy("winner").count(),
    )
    texts_match = text.eqNullSafe(original) | lower_ascii(text).eqNullSafe(
        lower_ascii(original)
    )
    return stored(
        pairs.filter(~texts_match)
        .select("key", lower_ascii(text).alias("text"))
        .distinct()
    )


def _resolve_digest_collisions(matched: DataFrame, collisions: DataFrame) -> DataFrame:
    """Reassign false positives to a canonical document with the same full text and recompute group sizes."""
    true_winners = salted_join(
        collisions,
        collisions.groupBy("text").agg(F.max("key").alias("true_winner")),
        "text",
    )
    corrections = {
        "winner": coalesce("true_winner", "winner"),
        "in_history": col("in_history") & col("true_winner").isNull(),
    }
    corrected = stored(
        matched.join(true_winners.drop("text"), "key", "left").withColumns(corrections)
    )
    group_sizes = stored(corrected.groupBy("winner").count())
    return salted_join(corrected, group_sizes, "winner", counts=group_sizes).withColumn(
        "group_size", col("count")
    )


def index_upper_half(docs: DataFrame) -> DigestIndex:
    """Index the upper half of the ``doc_id`` range as a default history, since larger IDs take precedence."""
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = docs.filter(col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    return DigestIndex.build(
        history, f"{new_scratch_folder(docs.sparkSession, 'digests')}/index"
    )


def find_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Map each row of ``docs`` to its canonical document.

    Texts found in the history map to the historical document. The rest are grouped by text, keeping the
    largest ``doc_id``. Without an index, the upper half of ``docs`` serves as the history, so the largest
    ID is always kept. A digest match alone never drops a row: rows whose text differs from their canonical
    document's, or whose canonical document is no longer in the history, are regrouped by full text.

    The result has ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with that text),
    ``kept``, the SHA-256 ``digest``, ``in_history`` and the row's ``key``.

    Null text is treated as empty, and long texts are not truncated. Null IDs have the lowest precedence.
    Rows with the same ID and text are counted separately and get the same result; other ties are broken
    by text hash. Empty input produces empty output, and other columns are ignored.
    """
    texts = (
        _select_keyed_texts(docs).union(_select_keyed_texts(index.history))
        if index
        else _select_keyed_texts(docs)
    )
    doc_digests, history_index = run_parallel_jobs(
        docs.sparkSession,
        lambda: stored(_digests(docs)),
        lambda: index or index_upper_half(docs),
    )
    digest_stats = stored(
        doc_digests.groupBy("digest").agg(
            count("*").alias("count"), F.max("key").alias("largest")
        )
    )
    winners = digest_stats.join(
        history_index.members(digest_stats), "digest", "left"
    ).select(
        "digest",
        coalesce("winner", "largest").alias("winner"),
        col("winner").isNotNull().alias("in_history"),
        col("count").alias("group_size"),
    )
    matched = stored(salted_join(doc_digests, winners, "digest", counts=digest_stats))

    collisions = _find_digest_collisions(matched, texts)
    return (
        matched
        if collisions.isEmpty()
        else _resolve_digest_collisions(matched, collisions)
    ).select(
        "key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("winner")).alias("kept"),
        "digest",
        "in_history",
        "key",
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Return one copy of each row that ``find_duplicates`` keeps, preserving all columns."""
    dedup_results = find_duplicates(docs, index)
    return replicate_rows(
        docs, dedup_results, row_key(), F.max(col("kept").cast("long"))
    )
