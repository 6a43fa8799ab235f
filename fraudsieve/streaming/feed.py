"""Streaming jobs for the transaction feed, which contains duplicates, out-of-order messages and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.money import sum_where
from fraudsieve.operators.labels import fraud_flag
from fraudsieve.plans.maintenance import (
    open_labelled_table,
    merge_feed,
    open_transaction_table,
)
from fraudsieve.plans.scoring import SCORED, Scorer
from fraudsieve.schema import MODEL_INPUTS
from fraudsieve.sources.scratch import checkpoint_rows
from fraudsieve.sources.upsert_table import SnapshotTable, UpsertTable
from fraudsieve.streaming.job import StreamJob, build_running_totals_writer


class FeedIngest(StreamJob):
    """Maintains the latest version of every event.

    The job is stateless: the table keeps the row with the highest ``message_id``, so duplicate, stale
    or replayed messages have no effect.
    """

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of feed messages."""
        table = open_transaction_table(self.spark, self.table_path)
        return self._launch(
            feed.writeStream.foreachBatch(lambda batch, _: merge_feed(table, batch))
        )

    def result(self) -> DataFrame:
        """Return one row per event, from the message with the highest ``message_id`` so far."""
        return open_transaction_table(self.spark, self.table_path).read()


class FeedScoring(StreamJob):
    """Scores feed messages and quarantines those with an unseen entry mode in ``<folder>/set_aside``.

    The job is stateless: both tables are keyed by ``message_id``, and rescoring a duplicate is idempotent.
    """

    def start(self, feed: DataFrame, scorer_folder: str) -> StreamingQuery:
        """Start or resume scoring a stream of feed messages with the dictionary and model in ``scorer_folder``."""
        scorer = Scorer.load(self.spark, scorer_folder)
        scores_table, quarantine_table = self._tables()

        def score_batch(batch: DataFrame, _: int) -> None:
            messages = checkpoint_rows(
                scorer.score(
                    batch.select("message_id", "event_id", *MODEL_INPUTS).distinct()
                )
            )
            was_scored = col("status") == SCORED
            scores_table.upsert(messages.filter(was_scored).drop(*MODEL_INPUTS))
            # Quarantined messages keep their model inputs so a later model can score them.
            quarantine_table.upsert(messages.filter(~was_scored))

        return self._launch(feed.writeStream.foreachBatch(score_batch))

    def result(self) -> DataFrame:
        """Return one row per processed message, whether scored or quarantined."""
        scores_table, quarantine_table = self._tables()
        return scores_table.read().unionByName(
            quarantine_table.read().drop(*MODEL_INPUTS)
        )

    def _tables(self) -> list[UpsertTable]:
        return [
            UpsertTable(self.spark, path, "message_id")
            for path in (self.table_path, f"{self.folder}/set_aside")
        ]


class FeedLabelling(StreamJob):
    """Labels feed events using fraud reports that may arrive months before or after them.

    A stream-stream join would keep every row of both streams in state. Aggregating their union by event
    keeps one small state entry per event, and emits the full labelled row whenever either side updates it.
    """

    def start(self, feed: DataFrame, reports: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of feed messages and a stream of fraud reports."""
        messages = feed.select(
            "event_id", "message_id", "transaction_time", "transaction_amount"
        )
        dated_reports = reports.filter(isnotnull("reported_time")).select(
            "event_id", "reported_time"
        )
        events = (
            messages.unionByName(dated_reports, allowMissingColumns=True)
            .groupBy("event_id")
            .agg(
                max_by("transaction_time", "message_id").alias("transaction_time"),
                max_by("transaction_amount", "message_id").alias("transaction_amount"),
                F.min("reported_time").alias("reported_time"),
            )
            .filter(isnotnull("transaction_time"))
            .withColumn("is_fraud_flag", fraud_flag())
        )
        table = open_labelled_table(self.spark, self.table_path)
        return self._launch(
            events.writeStream.outputMode("update").foreachBatch(
                lambda batch, _: table.upsert(batch)
            )
        )

    def result(self) -> DataFrame:
        """Return one labelled row per feed event processed so far."""
        return open_labelled_table(self.spark, self.table_path).read()


class FeedQuality(StreamJob):
    """Tracks daily message counts: total, over 24 hours late, missing a ZIP code, and with an undocumented mode."""

    def start(self, feed: DataFrame, entry_modes: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of feed messages and a static table of documented entry modes."""
        documented_modes = entry_modes.select(
            "pos_entry_mode", lit(True).alias("documented")
        )
        delay = col("received_time") - col("transaction_time")
        messages = feed.select(
            "message_id",
            "pos_entry_mode",
            col("transaction_time").cast("date").alias("txn_date"),
            (delay > timedelta(hours=24)).alias("late"),
            isnull("merchant_zip").alias("missing_zip"),
        )

        def aggregate_daily_counts(batch: DataFrame) -> DataFrame:
            group_counts = batch.groupBy(
                "txn_date", "pos_entry_mode", "late", "missing_zip"
            ).count()
            count = col("count")
            return (
                group_counts.join(documented_modes, "pos_entry_mode", "left")
                .groupBy("txn_date")
                .agg(
                    F.sum(count).alias("message_count"),
                    sum_where(col("late"), count).alias("late_count"),
                    sum_where(col("missing_zip"), count).alias("missing_zip_count"),
                    sum_where(isnull("documented"), count).alias(
                        "undocumented_mode_count"
                    ),
                )
            )

        return self._launch(
            build_running_totals_writer(
                messages, self._table(), ["txn_date"], aggregate_daily_counts
            )
        )

    def result(self) -> DataFrame:
        """Return one row per transaction date."""
        return self._table().read()

    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path)
