"""Substring deduplication: a count-min sketch finds candidate duplicate windows, and only those are grouped.

The corpus is stored in compressed blocks of bounded size, and each pass processes one block at a time.

1. Build a sketch of each block's windows. The corpus-wide sketch is sharded by hash, so it scales with the
   corpus and never has to fit on one node. Each shard merges the block sketches and returns one bit per window
   indicating whether the estimated count exceeds one. The sketch never underestimates, so no duplicate is missed.
2. Group the candidate windows by a 128-bit BLAKE2 digest of their words, first within each block and then
   across blocks. All but the earliest window in a group are duplicates.
3. Remove the words covered by duplicate windows from each block.

A non-candidate window costs four bytes of shuffle. Each distinct window is shuffled at most once per block
and pass, regardless of how often it occurs in that block.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from fraudsieve.llm.batches import (
    BATCH_BYTES,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    pack,
    unpack_binary_array,
)
from fraudsieve.llm.frames import stored
from fraudsieve.llm.words import mix_bits, text_bytes, window_hashes, word_hashes

WINDOW_WORDS = 20
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 3
BLOCKS_PER_SHARD = 2

# A candidate window: its digest, its document's sort key, and the position of its first word in the block.
_CANDIDATE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("content", "<i4"),
        ("place", "<u4"),
    ]
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def _flatten_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the arrays packed in a binary column and return the values and per-row item offsets."""
    data, offsets = unpack_binary_array(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _find_shard_offsets(sorted_shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in a sorted array and the offsets of their runs."""
    run_starts = np.flatnonzero(np.diff(sorted_shards.astype(np.int64), prepend=-1))
    return sorted_shards[run_starts].astype(np.int64), np.append(
        run_starts, len(sorted_shards)
    )


def _serialize_block(documents: pa.RecordBatch) -> dict:
    """Serialize a batch of documents into a single row as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(documents)
    return {"size": [documents.nbytes], "documents": [sink.getvalue().to_pybytes()]}


def _deserialize_block(block: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(block["documents"][0].as_py()).read_all()


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from ``keys`` and return the estimated count for each entry."""
    width = np.uint64(COUNTERS_PER_KEY * len(keys))
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    # Multiply-shift hashing, with a fixed odd multiplier for each row of the sketch.
    for multiplier in mix_bits(
        np.arange(1, SKETCH_DEPTH + 1, dtype=np.uint64)
    ) | np.uint64(1):
        buckets = keys * multiplier
        buckets >>= np.uint64(32)
        buckets *= width
        buckets >>= np.uint64(32)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets.view(np.int64), np.uint32(1))
        np.minimum(estimates, counters[buckets.view(np.int64)], out=estimates)
    return estimates


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge one shard's sketches and flag the keys that occur once in their block but may repeat in the corpus."""
    singleton_keys, offsets = _flatten_binary_column(sketches["once"], np.uint32)
    may_repeat = (
        count_min_estimates(
            np.concatenate(
                [
                    singleton_keys,
                    _flatten_binary_column(sketches["again"], np.uint32)[0],
                ]
            )
        )
        > 1
    )
    flags = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(may_repeat[: len(singleton_keys)])
    )
    return pa.table(
        {"block": sketches["block"], "shard": sketches["shard"], "repeated": flags}
    )


def _flag_duplicate_candidates(candidates: np.ndarray) -> np.ndarray:
    """Flag candidates whose digest matches an earlier one. Each document's candidates must be in position order."""
    sort_keys = ["high", "low", "doc_id", "content"]
    columns = pa.table(
        {name: np.ascontiguousarray(candidates[name]) for name in sort_keys}
    )
    order = pc.sort_indices(
        columns, [(name, "ascending") for name in sort_keys]
    ).to_numpy()
    high = candidates["high"][order]
    low = candidates["low"][order]
    is_duplicate = np.zeros(len(candidates), bool)
    is_duplicate[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return is_duplicate


def _find_duplicate_windows(reports: pa.Table) -> pa.Table:
    """For one shard, return the per-block positions of windows that also occur earlier in the corpus."""
    reports = reports.sort_by("block")
    candidates, offsets = _flatten_binary_column(reports["firsts"], _CANDIDATE_DTYPE)
    is_duplicate = _flag_duplicate_candidates(candidates)
    positions = pack(
        candidates["place"][is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
    )
    cross_block = pa.table({"block": reports["block"], "places": positions})
    return pa.concat_tables(
        [
            cross_block,
            pa.table({"block": reports["block"], "places": reports["places"]}),
        ]
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for each of the three passes. A block is passed as a single-row table."""

    width: int
    shards: int

    def _windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's shard-prefixed sketch key and start position, and each text's word offset."""
        hashes = [word_hashes(text.split()) for text in texts]
        offsets = lengths_to_offsets([len(words) for words in hashes])
        words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
        positions = np.flatnonzero(words_left >= self.width)
        keys = window_hashes(np.concatenate(hashes), self.width)[positions] % np.uint64(
            self.shards << 32
        )
        return keys, positions, offsets

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch per shard: the keys that occur once and those that occur more than once."""
        keys, counts = np.unique(
            self._windows(_deserialize_block(block)["text"].to_pylist())[0],
            return_counts=True,
        )
        shards, offsets = _find_shard_offsets(keys >> np.uint64(32))
        columns = {"shard": shards, "block": pa.repeat(block["block"][0], len(shards))}
        for name, mask in (("once", counts == 1), ("again", counts > 1)):
            columns[name] = pack(
                keys[mask].astype(np.uint32), lengths_to_offsets(mask)[offsets]
            )
        return pa.table(columns)

    def _digests(self, text: bytes, starts: np.ndarray) -> bytes:
        words = text.split()
        joined = b" ".join(words)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        bounds = zip(
            offsets[starts].tolist(), (offsets[starts + self.width] - 1).tolist()
        )
        return b"".join(
            [hashlib.blake2b(joined[start:end]).digest()[:16] for start, end in bounds]
        )

    def _suspects(self, documents: pa.Table, estimates: pa.Table) -> np.ndarray:
        texts = documents["text"].to_pylist()
        keys, positions, offsets = self._windows(texts)
        _, key_indices, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_candidate = counts > 1
        flags = estimates.sort_by("shard")["repeated"].combine_chunks().flatten()
        is_candidate[counts == 1] = flags.to_numpy(zero_copy_only=False)
        positions = positions[is_candidate[key_indices]]

        candidate_offsets = np.searchsorted(positions, offsets)
        candidate_counts = np.diff(candidate_offsets)
        digests = b"".join(
            self._digests(
                texts[row],
                positions[candidate_offsets[row] : candidate_offsets[row + 1]]
                - offsets[row],
            )
            for row in np.flatnonzero(candidate_counts)
        )
        candidates = np.empty(len(positions), _CANDIDATE_DTYPE)
        candidates["high"], candidates["low"] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        candidates["doc_id"] = np.repeat(
            documents["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), candidate_counts
        )
        candidates["content"] = np.repeat(
            documents["content"].to_numpy(), candidate_counts
        )
        candidates["place"] = positions
        return candidates

    def report(self, block: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the block's candidates per shard: full records for first occurrences, positions for duplicates."""
        candidates = self._suspects(_deserialize_block(block), estimates)
        candidates = candidates[
            np.argsort(candidates["high"] % np.uint64(self.shards), kind="stable")
        ]
        shards, offsets = _find_shard_offsets(
            candidates["high"] % np.uint64(self.shards)
        )
        is_duplicate = _flag_duplicate_candidates(candidates)
        return pa.table(
            {
                "shard": shards,
                "block": pa.repeat(block["block"][0], len(shards)),
                "firsts": pack(
                    candidates[~is_duplicate],
                    lengths_to_offsets(~is_duplicate)[offsets],
                ),
                "places": pack(
                    candidates["place"][is_duplicate],
                    lengths_to_offsets(is_duplicate)[offsets],
                ),
            }
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        documents = _deserialize_block(block)
        positions = np.sort(
            _flatten_binary_column(duplicates["places"], np.uint32)[0]
        ).astype(np.int64)
        word_counts = []
        removed_counts = []
        texts = []
        offset = 0
        for text in documents["text"].to_pylist():
            words = text.split()
            n_words = len(words)
            starts = (
                positions[slice(*positions.searchsorted([offset, offset + n_words]))]
                - offset
            )
            if len(starts):
                coverage_deltas = np.bincount(
                    starts, minlength=n_words + 1
                ) - np.bincount(starts + self.width, minlength=n_words + 1)
                words = list(compress(words, (coverage_deltas.cumsum() == 0).tolist()))
            word_counts.append(n_words)
            removed_counts.append(n_words - len(words))
            texts.append(b" ".join(words))
            offset += n_words
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": word_counts,
                "n_removed": removed_counts,
                "text": texts,
            }
        )


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every word in a window of ``width`` words whose word sequence also starts earlier in the corpus.

    Windows are ordered by ``doc_id``, then by position within the document. Duplicates are detected on
    the original input, before any removal. Each input row yields ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, which holds the remaining words joined by single spaces.

    Null and empty texts have no words, texts shorter than a window keep all their words, and long texts are
    not truncated. Null ids sort last and ties are broken by text hash, so a duplicate row counts as a
    later occurrence. Empty input yields empty output, and other columns are ignored.

    A task needs about twenty times ``block_bytes`` of memory. Larger blocks produce fewer, larger shuffle records.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("content"), text_bytes()
    )
    serialized = map_batches(
        texts, _serialize_block, "size long, documents binary", size=block_bytes
    )
    blocks = stored(serialized.withColumn("block", monotonically_increasing_id()))
    corpus_bytes = blocks.agg(F.sum("size")).first()[0] or 1
    processor = _BlockProcessor(
        width, ceil(corpus_bytes / block_bytes / BLOCKS_PER_SHARD)
    )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from processor.sketch(pa.table(batch[row : row + 1])).to_batches()

    def apply_per_shard(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        with_shard_id = df.withColumn("shard", col("shard").cast("int"))
        return (
            with_shard_id.repartitionById(processor.shards, "shard")
            .groupBy("shard")
            .applyInArrow(func, schema)
        )

    def apply_per_block(
        shard_results: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Re-alias the columns so the blocks can be cogrouped with a result derived from them. They shuffle only once.
        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(shard_results.groupBy("block"))
        )
        return cogrouped.applyInArrow(lambda block, rows: func(block, rows), schema)

    sketches = map_partitions(
        blocks, build_sketches, "shard long, block long, once binary, again binary"
    )
    estimates = stored(
        apply_per_shard(
            sketches, _merge_sketches, "block long, shard int, repeated array<boolean>"
        )
    )
    candidates = apply_per_block(
        estimates,
        processor.report,
        "shard long, block long, firsts binary, places binary",
    )
    duplicates = apply_per_shard(
        candidates, _find_duplicate_windows, "block long, places binary"
    )
    deduplicated = apply_per_block(
        duplicates,
        processor.cut,
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
