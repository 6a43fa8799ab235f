"""DataFrame helpers shared by the corpus operators: row keys, materialization and row replication."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from fraudsieve.sources import scratch

KEY_TYPE = "struct<doc_id: long, content: long>"
BROADCAST_ROWS = 250_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def row_key(*extra_columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of the text and ``extra_columns``, as IDs may be null or duplicated."""
    content_hash = xxhash64("text", *extra_columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup so Spark deletes a write's shuffle files as soon as it finishes."""
    with _conf_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _conf_lock:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as a table under ``spark.checkpoint.dir`` so it survives executor loss."""
    with freeing_shuffles(df.sparkSession):
        return scratch.stored(df)


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialized table of narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def replicate_rows(
    docs: DataFrame, plan: DataFrame, key: Column, copies: Column
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times specified by ``plan``, preserving all columns.

    ``plan`` must have one row per row of ``docs``, with the same ``key``. ``copies`` is an aggregate
    expression, evaluated on ``plan`` grouped by key, that gives the number of output rows for each key.
    """
    key_counts = plan.groupBy("key").agg(
        count("*").alias("present"), copies.alias("copies")
    )
    changes = stored(key_counts.filter(col("present") != col("copies")))
    joined = docs.select(key, struct("*").alias("doc")).join(
        broadcast_if_few(changes), "key", "left"
    )
    passthrough = joined.filter(coalesce("present", lit(1)) == 1)
    deduplicated = joined.filter(
        (col("present") > 1) & (col("copies") > 0)
    ).dropDuplicates(["key"])
    repeats = array_repeat(lit(0), coalesce("copies", lit(1)).cast("int"))
    return (
        passthrough.unionByName(deduplicated)
        .select("doc", explode(repeats))
        .select("doc.*")
    )
