"""Deterministic, exact-size dataset splits.

Rows are ordered by a salted hash and the first ones are held out. This does not require a full sort:
each row's key is compared with the *cutoff*, the key of the last held-out row.

Hashes are uniformly distributed, so the cutoff lies in a narrow band around the held-out fraction. One
pass counts the rows on either side of the band and retains the roughly 5 * sqrt(N) keys inside it.
If the cutoff falls outside the band, the pass is retried with a wider one.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    least,
    length,
    lit,
    when,
)

from fraudsieve import defaults
from fraudsieve.functions.calendar import format_timestamp
from fraudsieve.functions.hashing import hash_sort_key
from fraudsieve.operators.ordering import number_rows
from fraudsieve.sources.scratch import checkpoint_rows, stored
from fraudsieve.sources.tables import explode_literal_rows

# An aggregate function that can merge its own partial results (sum, min, max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]

TRAIN, VALIDATE = "train", "validate"

_BAND_DEVIATIONS = 5.0
_BOUNDARY_HEX_DIGITS = 13


@dataclass(frozen=True)
class ValidationSplit:
    """Holds out the first ``floor(fraction * N)`` rows, ordered by the hash of timestamp, event id and salt."""

    salt: str = defaults.SPLIT_SALT
    fraction: float = defaults.VALIDATE_FRACTION

    def __post_init__(self) -> None:
        if not 0 < self.fraction < 1:
            raise ValueError(
                f"the held-out fraction must lie between 0 and 1, not {self.fraction}"
            )

    @staticmethod
    def identity() -> Column:
        """Return the row identifier string that is hashed with the salt."""
        return concat_ws("|", format_timestamp(), "event_id")

    def held_out_count(self, row_count: int) -> int:
        """Return the number of rows to hold out from a total of ``row_count``."""
        return math.floor(self.fraction * row_count)

    def key(self) -> Column:
        """Return the salted hash used as the sort key."""
        return hash_sort_key(self.identity(), self.salt)


@dataclass(frozen=True)
class ExperimentSplit(ValidationSplit):
    """Holds out the rows ranked strictly below ``fraction * N``, ordered by the hash of event id and salt."""

    salt: str = defaults.TEST_SALT
    fraction: float = defaults.TEST_FRACTION

    @staticmethod
    def identity() -> Column:
        return col("event_id")

    def held_out_count(self, row_count: int) -> int:
        return max(math.ceil(Fraction(str(self.fraction)) * row_count) - 1, 0)


def create_validation_split(salt: str, fraction: float) -> ValidationSplit | None:
    """Create a validation split from user settings, or return ``None`` if ``fraction`` is -0.5 or less."""
    return None if fraction <= -0.5 else ValidationSplit(salt, fraction)


def split_label(held_out: Column) -> Column:
    """Label held-out rows ``validate`` and all other rows ``train``."""
    return when(held_out, VALIDATE).otherwise(TRAIN).alias("split")


def union_splits(subsets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the subsets of a split, recording each row's subset name in the ``split`` column."""
    return reduce(
        DataFrame.union,
        (df.withColumn("split", lit(name)) for name, df in subsets.items()),
    )


def is_held_out(
    df: DataFrame, split: ValidationSplit, row_count: int | None = None
) -> Column:
    """Return a predicate that matches exactly the held-out rows of ``df``."""
    return split.key() <= find_split_cutoffs(df, [split], row_count)[split.salt]


def materialize_splits(
    df: DataFrame, splits: Sequence[ValidationSplit]
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Materialize each split's training and held-out sets, keyed by salt, so later reads do not rehash the rows."""
    cutoffs = find_split_cutoffs(df, splits)
    flag_columns = {
        split.salt: f"_held_out_{index}" for index, split in enumerate(splits)
    }
    flagged_df = stored(
        df.withColumns(
            {
                flag_columns[split.salt]: split.key() <= cutoffs[split.salt]
                for split in splits
            }
        )
    )
    return {
        salt: tuple(
            flagged_df.filter(predicate).drop(*flag_columns.values())
            for predicate in (~col(flag), col(flag))
        )
        for salt, flag in flag_columns.items()
    }


def number_in_hash_order(transactions: DataFrame, split: ValidationSplit) -> DataFrame:
    """Return each event's ``random_row_order`` (1 to N), its split label and the hash ``key`` that determines both."""
    # Range partitioning reads its input twice, so checkpoint to avoid hashing twice.
    keyed_df = checkpoint_rows(
        transactions.select("event_id", split.key().alias("key"))
    )
    numbered_df = number_rows(keyed_df, [], ["key"], "random_row_order")
    held_out = col("random_row_order") <= split.held_out_count(transactions.count())
    return numbered_df.select(
        "event_id", "random_row_order", split_label(held_out), "key"
    )


def find_split_cutoffs(
    df: DataFrame, splits: Sequence[ValidationSplit], row_count: int | None = None
) -> dict[str, str]:
    """Return each split's cutoff, keyed by salt. A split with no held-out rows gets a cutoff below every key.

    Pass ``row_count``, the exact number of rows in ``df``, to skip the count.
    """
    for partial_aggs in _iter_widening_band_aggregates(
        df, splits, groups=(), measures={}, row_count=row_count
    ):
        cutoffs = (
            partial_aggs.filter("is_cut").select("salt", "key", "missed").collect()
        )
        if not any(cutoff.missed for cutoff in cutoffs):
            return {split.salt: "" for split in splits} | {
                cutoff.salt: cutoff.key for cutoff in cutoffs
            }


def aggregate_splits(
    df: DataFrame,
    splits: Sequence[ValidationSplit],
    groups: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate the training and held-out sets of one or more splits of the same type, hashing ``df`` only once.

    Returns one row per ``salt``, ``split`` label and group, with ``row_count`` and the measures.
    """
    for partial_aggs in _iter_widening_band_aggregates(df, splits, groups, measures):
        totals = checkpoint_rows(
            partial_aggs.groupBy("salt", split_label(col("held_out")), *groups).agg(
                F.sum("row_count").alias("row_count"),
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
                bool_or("missed").alias("missed"),
            )
        )
        if totals.filter("missed").isEmpty():
            return totals.drop("missed")


def _iter_widening_band_aggregates(
    df: DataFrame,
    splits: Sequence[ValidationSplit],
    groups: Sequence[str],
    measures: Mapping[str, Measure],
    row_count: int | None = None,
) -> Iterator[DataFrame]:
    """Yield partial aggregates by ``salt``, ``key`` and group for progressively wider bands.

    Keys outside the band are clamped to its bounds, so nearly all rows are combined before the shuffle.
    ``missed`` flags a cutoff that falls on a bound, where clamping hides its exact key.
    """
    if len({split.salt for split in splits}) < len(splits):
        raise ValueError("splits that are made together need different salts")
    row_count = df.count() if row_count is None else row_count
    df = df.withColumn("_identity", splits[0].identity())

    clamped_key = greatest(
        "_low", least("_high", hash_sort_key(col("_identity"), col("salt")))
    )
    cumulative_window = (
        Window.partitionBy("salt")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    held_out = col("_reached") - col("row_count") < col("_quota")
    is_cutoff = held_out & (col("_reached") >= col("_quota"))
    flags = {
        "held_out": held_out,
        "is_cut": is_cutoff,
        "missed": is_cutoff & (length("key") <= _BOUNDARY_HEX_DIGITS),
    }
    # The final band spans at least row_count standard deviations, so it covers every key.
    for attempt in range(row_count.bit_length() // 2 + 1):
        bands = [
            _compute_cutoff_band(split, row_count, _BAND_DEVIATIONS * 4**attempt)
            for split in splits
        ]
        yield (
            df.select(
                "*",
                explode_literal_rows(
                    bands, "salt string, _quota long, _low string, _high string"
                ),
            )
            .groupBy("salt", "_quota", clamped_key.alias("key"), *groups)
            .agg(
                count("*").alias("row_count"),
                *(
                    agg_fn(column).alias(name)
                    for name, (agg_fn, column) in measures.items()
                ),
            )
            .withColumn("_reached", F.sum("row_count").over(cumulative_window))
            .withColumns(flags)
        )
    raise ValueError("rows without an event id cannot be split")


def _compute_cutoff_band(
    split: ValidationSplit, row_count: int, num_stddevs: float
) -> tuple[str, int, str, str]:
    margin = (
        num_stddevs
        * (math.sqrt(split.fraction * (1 - split.fraction) * row_count) + 1)
        / (row_count + 1)
    )
    return (
        split.salt,
        split.held_out_count(row_count),
        _quantile_to_hex_key(split.fraction - margin),
        _quantile_to_hex_key(split.fraction + margin),
    )


def _quantile_to_hex_key(quantile: float) -> str:
    """Return a boundary string at approximately the given ``quantile`` of all keys. Keys start with hex digits."""
    return (
        "g"
        if quantile >= 1
        else f"{int(max(quantile, 0) * 16**_BOUNDARY_HEX_DIGITS):0{_BOUNDARY_HEX_DIGITS}x}"
    )
