"""Parquet tables with atomic overwrites and upserts.

::

    <path>/generation-000000002/snapshot/
    <path>/generation-000000002/change-000000001/

A folder is committed once its completion marker is written, so an interrupted write leaves the table
unchanged and is safe to retry. Nothing is deleted: older generations are never read again and may be
expired. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from fraudsieve.operators.ordering import get_latest_per_key
from fraudsieve.sources import files
from fraudsieve.sources.tables import read_bucketed_files, write_bucketed_files

_COMPLETE = "_COMPLETE"
_CHANGES_BEFORE_COMPACTION = 8


@dataclass(frozen=True)
class SnapshotTable:
    """A table that supports only full overwrites."""

    spark: SparkSession
    path: str

    def generation(self) -> int:
        """Return the zero-based generation of the latest committed snapshot, or -1 if there is none."""
        numbers = reversed(self._numbers(self.path, "generation"))
        return next(
            (number for number in numbers if self._is_complete(self._snapshot(number))),
            -1,
        )

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self.generation() >= 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(self._snapshot(self._current()))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as the next generation."""
        self._write(self._snapshot(self.generation() + 1), df.write.parquet)

    def _current(self) -> int:
        if (generation := self.generation()) < 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return generation

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:09d}"

    def _snapshot(self, generation: int) -> str:
        return f"{self._folder(generation)}/snapshot"

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = files.list_names(self.spark, folder)
        return [
            int(name.removeprefix(f"{prefix}-"))
            for name in names
            if name.startswith(f"{prefix}-")
        ]

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/{_COMPLETE}")

    def _write(self, folder: str, write: files.Writer) -> None:
        files.publish_output(self.spark, folder, write)
        files.write_text(self.spark, f"{folder}/{_COMPLETE}", "")


@dataclass(frozen=True)
class UpsertTable(SnapshotTable):
    """A merge-on-read table with one row per ``key``. Upsert cost scales with the update, not the table.

    The snapshot is bucketed by the key, so reads join it to the change sets in one pass without
    shuffling it. For rows with the same key the last write wins, unless ``version`` names a column,
    in which case the row with the higher version wins regardless of write order.
    """

    key: str
    version: str | None = None

    def read(self) -> DataFrame:
        """Read the current rows, merging the snapshot with its change sets."""
        return self.read_with_snapshot().drop("snapshot")

    def read_with_snapshot(self) -> DataFrame:
        """Read the current rows with a ``snapshot`` struct column holding each key's snapshot row, or null."""
        generation = self._current()
        snapshot_df = read_bucketed_files(self.spark, self._snapshot(generation))
        live_numbers = self._live_changes(generation)
        if not live_numbers:
            return snapshot_df.withColumn("snapshot", struct("*"))

        changes = self._latest(
            [self._read_change(generation, number) for number in live_numbers]
        )
        row = struct(*snapshot_df.columns)
        old = snapshot_df.select(self.key, row.alias("snapshot"))
        new = changes.select(self.key, row.alias("change"))
        use_snapshot = isnull("change")
        if self.version:
            use_snapshot |= struct(f"snapshot.{self.version}") > struct(
                f"change.{self.version}"
            )
        merged_columns = (
            when(use_snapshot, col("snapshot")[column])
            .otherwise(col("change")[column])
            .alias(column)
            for column in snapshot_df.columns
        )
        return old.join(new, self.key, "full").select(*merged_columns, "snapshot")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as the next generation."""
        self._write(
            self._snapshot(self.generation() + 1),
            lambda folder: write_bucketed_files(df, folder, self.key),
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows in ``df``, which must have unique keys.

        Change sets are merged like carries in a binary counter, so after n upserts at most log2(n) + 1 are
        read. They are periodically compacted into a new snapshot if their total size exceeds the current one's.
        """
        generation = self.generation()
        if generation < 0:
            self.replace(df)
            return
        live_numbers = self._live_changes(generation)
        number = max(live_numbers, default=0) + 1
        to_merge = [
            self._read_change(generation, prior)
            for prior in live_numbers
            if prior > number & (number - 1)
        ]
        self._write(
            self._change(generation, number),
            self._latest([*to_merge, df]).write.parquet,
        )
        if number % _CHANGES_BEFORE_COMPACTION == 0:
            snapshot_bytes = files.size_in_bytes(self.spark, self._snapshot(generation))
            if (
                files.size_in_bytes(self.spark, self._folder(generation))
                > 2 * snapshot_bytes
            ):
                self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot."""
        self.replace(self.read())

    def _change(self, generation: int, number: int) -> str:
        return f"{self._folder(generation)}/change-{number:09d}"

    def _read_change(self, generation: int, number: int) -> DataFrame:
        return self.spark.read.parquet(self._change(generation, number))

    def _live_changes(self, generation: int) -> list[int]:
        """Return the numbers of change sets not merged into a later one, oldest first: [8, 12, 13] after 13 upserts."""
        numbers = reversed(self._numbers(self._folder(generation), "change"))
        last = next(
            (
                number
                for number in numbers
                if self._is_complete(self._change(generation, number))
            ),
            0,
        )
        return [
            last >> bit << bit
            for bit in reversed(range(last.bit_length()))
            if last >> bit & 1
        ]

    def _latest(self, changes: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key, by ``version`` if set and then write order. Pass ``changes`` oldest first."""
        if len(changes) == 1:
            return changes[0]
        numbered = reduce(
            DataFrame.unionByName,
            (df.withColumn("_turn", lit(n)) for n, df in enumerate(changes)),
        )
        return get_latest_per_key(
            numbered, [self.key], [*filter(None, [self.version]), "_turn"]
        ).drop("_turn")
