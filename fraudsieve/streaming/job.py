"""Shared utilities for streaming jobs: storage layout, query startup, deduplication and running totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudsieve.sources.upsert_table import SnapshotTable

# State is unbounded without a watermark, so store it on disk with RocksDB rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its output in ``<folder>/table`` and its checkpoint in ``<folder>/progress``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it processes
    all available data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @property
    def table_path(self) -> str:
        """The path of the output table."""
        return f"{self.folder}/table"

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress").trigger(
            **trigger
        )
        # A query copies the session config at startup. Set defaults temporarily without overriding user settings.
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle; a row is new if all its occurrences have the same micro-batch timestamp.
    """
    with_time = stream.withColumn("_batch_time", unix_micros(current_timestamp()))
    seen = with_time.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return seen.filter("_is_new").drop("_is_new")


def build_running_totals_writer(
    stream: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that runs ``aggregate_batch`` on new rows and adds the result to ``table``'s totals by ``keys``.

    Each micro-batch writes one table generation, so replayed batches are detected and skipped.
    """

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        if table.generation() >= batch_id:
            # A replayed batch must still be fully consumed for Spark to rebuild its state.
            batch.count()
            return
        totals = aggregate_batch(batch)
        if table.exists():
            sums = [
                F.sum(column).alias(column)
                for column in totals.columns
                if column not in keys
            ]
            totals = totals.unionByName(table.read()).groupBy(*keys).agg(*sums)
        table.replace(totals)

    return (
        deduplicate_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(update_totals)
    )
