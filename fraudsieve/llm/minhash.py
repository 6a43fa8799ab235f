"""Shingling, circulant MinHash signatures (Li and Li, 2022) and exact Jaccard similarity checks."""

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fraudsieve.llm.words import mix_bits, window_hashes, word_hashes

SHINGLE_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 512


@lru_cache(maxsize=1)
def permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose column k is the second permutation circularly shifted by k."""
    sort_keys = mix_bits(
        mix_bits(np.arange(2 * SHINGLE_UNIVERSE_SIZE, dtype=np.uint64))
        + np.uint64(seed)
    )
    first, second = np.argsort(sort_keys.reshape(2, SHINGLE_UNIVERSE_SIZE)).astype(
        np.uint32
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) scheme for near-duplicate detection.

    Texts match if the Jaccard similarity of their shingle sets is at least ``percent``. A pair with
    similarity s shares no band with probability about ``(1 - s ** band_width) ** bands``. With the defaults,
    this false negative rate is one in 80 million at the threshold and drops quickly above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_width: int = 4
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_width) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and bands must not be empty, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams after ASCII lowercasing. Texts shorter than n words form one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        hashes = word_hashes(text.lower().split())
        if not len(hashes):
            return hashes
        sorted_hashes = np.sort(
            window_hashes(hashes, min(self.shingle_words, len(hashes)))
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature. Entry k is the minimum after the first permutation, then the second shifted by k."""
        first, shifted = permutations(self.seed, self.bands * self.band_width)
        indices = first[hashes % np.uint64(SHINGLE_UNIVERSE_SIZE)]
        signature = np.full(shifted.shape[1], SHINGLE_UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
        return signature

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute LSH bucket IDs for stacked signatures by hashing each band's index and values."""
        bands = signatures.reshape(-1, self.bands, self.band_width)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for offset in range(self.band_width):
            buckets = mix_bits(buckets) + bands[:, :, offset]
        return mix_bits(buckets).view(np.int64)

    def describe(self, texts: pa.Array) -> dict:
        """Return the ``size``, 128-bit ``digest`` and LSH ``buckets`` of each text's shingle set."""
        shingle_sets = [self.shingle_hashes(text) for text in texts.to_pylist()]
        buckets = self.buckets(
            np.stack([self.signature(hashes) for hashes in shingle_sets])
        )
        return {
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets],
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), self.bands
            ).cast(pa.list_(pa.int64())),
        }

    def linked(self, texts_a: pa.Array, texts_b: pa.Array) -> list[bool]:
        """Check whether each pair of texts meets the Jaccard threshold, using full, unhashed shingle sets."""
        shingles = lru_cache(maxsize=4)(self.shingles)

        def meets_threshold(set_a: set, set_b: set) -> bool:
            overlap = len(set_a & set_b)
            return overlap > 0 and 100 * overlap >= self.percent * (
                len(set_a) + len(set_b) - overlap
            )

        return [
            meets_threshold(shingles(a), shingles(b))
            for a, b in zip(texts_a.to_pylist(), texts_b.to_pylist())
        ]
