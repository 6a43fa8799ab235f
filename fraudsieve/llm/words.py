"""Text helpers and hashing of words and word n-grams.

Words are tokens delimited by ASCII whitespace, matching ``bytes.split``.
"""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, translate
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary").alias(column)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each sliding window of ``window_size`` words."""
    window_count = max(len(hashes) - window_size + 1, 0)
    ngram_hashes = hashes[:window_count].copy()
    for offset in range(1, window_size):
        ngram_hashes *= np.uint64(
            0x9E3779B97F4A7C15
        )  # Odd multiplier: 2**64 divided by the golden ratio
        ngram_hashes += hashes[offset : offset + window_count]
    return mix_bits(ngram_hashes)
