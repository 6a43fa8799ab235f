"""Event deduplication and version resolution for sources that send duplicates or corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, struct, when, xxhash64

from fraudsieve.operators.ordering import get_latest_per_key
from fraudsieve.schema import TRANSACTION_COLUMNS

_VALUE_COLUMNS = [column for column in TRANSACTION_COLUMNS if column != "event_id"]


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the message with the highest ``message_id`` for each event."""
    return get_latest_per_key(feed, ["event_id"], ["message_id"])


def deduplicate_events(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to one row per event, with its row ``count`` and the minimum of each of ``extra_columns``.

    ``conflicting`` flags events whose rows differ in a transaction column, meaning none can be trusted.
    Rows are compared by a 64-bit hash, so each task shuffles an event's values only once.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = xxhash64(*_VALUE_COLUMNS, *map(isnull, _VALUE_COLUMNS))
    return df.groupBy("event_id").agg(
        *(first(column).alias(column) for column in _VALUE_COLUMNS),
        *(F.min(column).alias(column) for column in extra_columns),
        count("*").alias("count"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )


def summarize_conflicts(events: DataFrame) -> DataFrame:
    """Summarize deduplicated events as one row per ``conflicting`` event, plus one null-id row for the rest.

    The ``events`` column is the number of events a row represents, and ``count`` is their total source row count.
    """
    conflicting_id = when(col("conflicting"), col("event_id")).alias("event_id")
    return events.groupBy("conflicting", conflicting_id).agg(
        count("*").alias("events"), F.sum("count").alias("count")
    )


def find_new_events(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest version of each event in ``feed`` that is not in ``history``."""
    return get_latest_versions(feed).join(history, "event_id", "left_anti")


def with_change_type(merged_df: DataFrame) -> DataFrame:
    """Classify each merged row as ``inserted``, ``updated`` or ``unchanged`` relative to its previous ``snapshot``."""
    is_unchanged = struct(
        *(f"snapshot.{column}" for column in _VALUE_COLUMNS)
    ) == struct(*_VALUE_COLUMNS)
    change_type = (
        when(isnull("snapshot"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return merged_df.select(*TRANSACTION_COLUMNS, change_type.alias("change_kind"))
