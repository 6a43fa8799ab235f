"""Byte-level BPE encoding and decoding, using a segment tree to find the next merge.

Both are map-only operations with no shuffle. Token ids are packed into one binary value per document, as
little-endian unsigned 32-bit integers. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fraudsieve.llm.batches import map_batches, pack, unpack_binary_array
from fraudsieve.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from fraudsieve.llm.words import text_bytes

_NO_RANK = 2**32


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf of a min segment tree, propagating upwards until an ancestor's minimum is unchanged."""
    while node and tree[node] != value:
        tree[node] = value
        sibling = tree[node ^ 1]
        if sibling < value:
            value = sibling
        node >>= 1


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids by merging the lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    Leaf ``i`` of the tree holds ``rank * n + i`` for the pair that starts at byte ``i``, so the root is
    the next merge. Each merge updates three leaves, so a piece of n bytes takes O(n log n) time.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    unranked = _NO_RANK * n
    tree = (
        [unranked] * n
        + [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
        + [unranked]
    )
    for node in range(n - 1, 0, -1):
        left_min = tree[2 * node]
        right_min = tree[2 * node + 1]
        tree[node] = left_min if left_min < right_min else right_min
    prev_start = list(range(-1, n))
    next_start = list(range(1, n + 1))

    while tree[1] < unranked:
        left = tree[1] % n
        right = next_start[left]
        end = next_start[left] = next_start[right]
        prev_start[end] = left
        _set_leaf(tree, n + right, unranked)
        if left:
            previous = prev_start[left]
            _set_leaf(
                tree,
                n + previous,
                get_rank(piece[previous:end], _NO_RANK) * n + previous,
            )
        _set_leaf(
            tree,
            n + left,
            (
                get_rank(piece[left : next_start[end]], _NO_RANK) * n + left
                if end < n
                else unranked
            ),
        )

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class Vocabulary:
    """BPE encoder and decoder built from a ranks file with one base64 token and its rank per line."""

    def __init__(self, ranks_data: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in ranks_data.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self._splitter = regex.compile(pattern)
        self.encode = ChunkEncoder(
            lambda chunks: list(map(self._encode_chunk, chunks)),
            pattern == SPLIT_PATTERN,
        )

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        ids = []
        for match in self._splitter.finditer(chunk.decode(errors="surrogateescape")):
            if piece := match[0].encode(errors="surrogateescape"):
                ids += merge_pairs(piece, self._ranks)
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode concatenated token ids into bytes per document, using ``offsets`` as the document boundaries."""
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = unpack_binary_array(tokens)
        return pack(data, token_offsets[offsets])


# Cache the vocabulary per worker so that it and its chunk cache are reused across tasks.
_vocabulary = lru_cache(maxsize=1)(Vocabulary)


def _encode_batch(
    batch: pa.RecordBatch, ranks_data: bytes, pattern: str, round_trip: bool
) -> dict:
    vocabulary = _vocabulary(ranks_data, pattern)
    ids, offsets = vocabulary.encode(batch["text"])
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets).astype(np.int64),
        "ids": pack(ids, offsets),
    }
    return (
        {**columns, "decoded": vocabulary.decode(ids, offsets)}
        if round_trip
        else columns
    )


def _decode_batch(batch: pa.RecordBatch, ranks_data: bytes) -> dict:
    data, offsets = unpack_binary_array(batch["ids"])
    decoded = _vocabulary(ranks_data, SPLIT_PATTERN).decode(
        data.view("<u4"), offsets // 4
    )
    return {"doc_id": batch["doc_id"], "decoded": decoded}


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``n_tokens`` and ``ids``. ``round_trip`` adds the ``decoded`` bytes.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. ``ranks_file``
    only needs to exist on the driver.

    Null and empty texts produce no ids. Long texts and words are never truncated. Rank ties are broken
    by merging the leftmost pair first. Duplicate rows and rows with a null ``doc_id`` are preserved, empty
    input produces an empty result, and other columns are ignored.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )
    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    return map_batches(
        texts,
        lambda batch: _encode_batch(batch, ranks_broadcast.value, pattern, round_trip),
        schema,
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded`` bytes. Null is treated as empty; unknown ids raise an error."""
    ranks_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )
    ids = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(
        ids,
        lambda batch: _decode_batch(batch, ranks_broadcast.value),
        "doc_id long, decoded binary",
        "ids",
    )
