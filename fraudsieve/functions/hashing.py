"""Deterministic pseudo-randomness based on hashes of row values, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5, pmod, xxhash64

_UNIFORM_RESOLUTION = 2**53


def hash_sort_key(key: Column, salt: Column | str) -> Column:
    """Build a string sort key that orders rows by the MD5 hex digest of ``<key>|<salt>``, then by ``event_id``."""
    return concat(md5(concat_ws("|", key, lit(salt))), "event_id")


def uniform_draw(key_col: str, salt: str) -> Column:
    """Hash a key column and a salt to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(salt), key_col), _UNIFORM_RESOLUTION) / _UNIFORM_RESOLUTION
