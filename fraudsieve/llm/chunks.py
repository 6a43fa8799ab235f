"""Tokenise each distinct word of a corpus once instead of at every occurrence.

Byte-level BPE encodes each match of its split pattern separately. Texts can therefore be split at any
guaranteed match boundary, and the token ids of the resulting chunks can be cached and concatenated.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fraudsieve.llm.batches import pack, spans, unpack_binary_array

# The split pattern of the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_CHUNKS = 900_000
CACHE_BYTES = 64 * 2**20
_ENCODE_BYTES = 2**17

_BLANK, _UNSURE, _WIDE, _MARK, _LETTER = range(5)
# In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
_WIDE_BLANK_LEADS = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if chr(byte) in string.whitespace:
        return _BLANK
    if byte < 0x20 or byte in _WIDE_BLANK_LEADS:
        return _UNSURE
    if byte >= 0x80:
        return _WIDE
    return _LETTER if chr(byte).isalpha() else _MARK


_KINDS = bytes(map(_classify_byte, range(256)))


def find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets in concatenated texts that preserve every ``SPLIT_PATTERN`` match. Includes text boundaries."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_KINDS) + bytes([_UNSURE]), np.uint8
    )
    is_boundary = np.zeros(len(byte_classes), bool)
    is_boundary[offsets] = True
    # Split off the last whitespace byte before a word: a space prefixes the word, any other forms its own chunk.
    is_last_whitespace = (
        (byte_classes[:-1] == _BLANK) & (byte_classes[1:] >= _WIDE) & ~is_boundary[1:]
    )
    is_boundary[:-1] |= is_last_whitespace
    is_boundary[1:] |= is_last_whitespace & (data != ord(" "))
    is_boundary[1:] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Text encoder with a bounded chunk cache that calls ``encode`` only on cache misses.

    Disable ``split_texts`` for tokenizers with a different split pattern; each text is then a single chunk.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[list[int]]], split_texts: bool
    ):
        self._encode = encode
        self._cut_texts = split_texts
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids."""
        data, offsets = unpack_binary_array(texts)
        split_offsets = (
            find_safe_split_offsets(data, offsets)
            if self._cut_texts
            else np.unique(offsets)
        )
        num_cached = len(self._chunks)
        # Dictionary indices follow order of first appearance, so cached chunks keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._chunks, pack(data, split_offsets)]
        ).dictionary_encode()
        new_chunks = dict_encoded.dictionary[num_cached:]
        new_ids = [
            pa.array(self._encode(new_chunks[start:end].to_pylist()), self._ids.type)
            for start, end in spans(unpack_binary_array(new_chunks)[1], _ENCODE_BYTES)
        ]
        self._chunks, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        self._forget_latest()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _forget_latest(self) -> None:
        """Evict the newest entries until the cache fits its limits. Chunks first seen late tend to be the rarest."""
        while (
            len(self._chunks) > CACHE_CHUNKS
            or self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            num_retained = len(self._chunks) * 7 // 8
            self._chunks, self._ids = (
                self._chunks[:num_retained],
                self._ids[:num_retained],
            )
