"""A static lookup table, partitioned so each micro-batch reads only the partitions containing its events."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fraudsieve.sources import files
from fraudsieve.sources.tables import write_table

EVENTS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 32


def _part(num_partitions: int) -> Column:
    return pmod(xxhash64("event_id"), lit(num_partitions)).cast("int")


@dataclass(frozen=True)
class EventLookup:
    """A lookup table hash-partitioned by ``event_id``.

    Partition size is bounded, and a batch of k events reads at most k partitions regardless of history size.
    """

    rows: DataFrame
    parts: int

    @staticmethod
    def store(df: DataFrame, path: str, event_count: int) -> None:
        """Hash-partition and write ``df``, which contains at most ``event_count`` events."""
        num_partitions = max(
            MIN_PARTITIONS, math.ceil(event_count / EVENTS_PER_PARTITION)
        )
        partitioned = (
            df.withColumn("part", _part(num_partitions))
            .repartition("part")
            .sortWithinPartitions("part", "event_id")
        )
        write_table(partitioned, path, ["part"])
        files.write_text(
            df.sparkSession,
            f"{path}/_layout",
            f"{num_partitions}\n{partitioned.schema.toDDL()}",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a lookup table written by ``store``."""
        num_partitions, schema = files.read_text(spark, f"{path}/_layout").splitlines()
        return cls(spark.read.schema(schema).parquet(path), int(num_partitions))

    def near(self, batch: DataFrame) -> DataFrame:
        """Return all rows from the partitions that the event IDs in ``batch`` hash to."""
        partition_ids = [
            partition_id
            for (partition_id,) in batch.select(_part(self.parts)).distinct().collect()
        ]
        return self.rows.filter(col("part").isin(partition_ids)).drop("part")
