"""Streaming jobs that update monthly review queues from predictions and fraud losses from reports.

Each job materializes the static data it needs once, on first start, so the cost of a
micro-batch scales with the batch size rather than the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.calendar import year_month
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators import review
from fraudsieve.plans.progress import run_stage_if_incomplete
from fraudsieve.sources.scratch import broadcast_if_small, checkpoint_rows, stored
from fraudsieve.sources.upsert_table import SnapshotTable
from fraudsieve.streaming.job import StreamJob, build_running_totals_writer
from fraudsieve.streaming.lookup import EventLookup

_QUEUE_KEYS = ("model_name", "month_index")
_EVENT_COLUMNS = ("event_id", "transaction_time", "transaction_amount")
_QUEUE_ENTRY_COLUMNS = ("model_name", "score", *_EVENT_COLUMNS)


class LiveReviewQueues(StreamJob):
    """Maintains each model's monthly review queues.

    The stored queues are the only state. State is bounded because an entry evicted from its
    queue can never re-enter it. Merging a batch is idempotent.
    """

    def start(
        self, predictions: DataFrame, transactions: DataFrame, capacity: int
    ) -> StreamingQuery:
        """Start or resume the query on a predictions stream and the static transactions table."""
        table = self._table()
        lookup_path = f"{self.folder}/events"

        def write_event_lookup() -> None:
            EventLookup.store(
                transactions.select(*_EVENT_COLUMNS), lookup_path, transactions.count()
            )

        run_stage_if_incomplete(self.spark, self.folder, "events", write_event_lookup)
        event_lookup = EventLookup.load(self.spark, lookup_path)

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            scored = review.scored_transactions(batch_df, event_lookup.near(batch_df))
            queues = review.build_review_queue(
                scored.select(*_QUEUE_ENTRY_COLUMNS), capacity
            )
            if table.exists():
                candidates = (
                    queues.unionByName(table.read())
                    .select(*_QUEUE_ENTRY_COLUMNS)
                    .distinct()
                )
                queues = review.build_review_queue(candidates, capacity)
            table.replace(queues)

        return self._launch(predictions.writeStream.foreachBatch(merge_batch))

    def result(self) -> DataFrame:
        """Return the current review queues."""
        queues = self._table().read()
        return queues.select(
            "model_name",
            year_month(),
            "review_rank",
            "event_id",
            "score",
            "transaction_amount",
        )

    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path)


class LiveFraudLosses(StreamJob):
    """Updates each month's prevented and incurred fraud losses as reports arrive.

    Only an event's first report with a non-null timestamp counts. Review decisions are computed once, on first start.
    """

    def start(
        self,
        reports: DataFrame,
        predictions: DataFrame,
        transactions: DataFrame,
        capacity: int,
    ) -> StreamingQuery:
        """Start or resume the query on a reports stream and the static predictions and transactions tables."""
        lookup_path = f"{self.folder}/reviews"
        is_reviewed = isnotnull("review_rank")

        def write_review_lookup() -> None:
            scored = stored(
                review.scored_transactions(predictions, transactions).select(
                    *_QUEUE_ENTRY_COLUMNS
                )
            )
            ranks = review.build_review_queue(scored, capacity).select(
                "event_id", "model_name", "review_rank"
            )
            decisions = scored.drop("score").join(
                broadcast_if_small(ranks), ["event_id", "model_name"], "left"
            )
            EventLookup.store(decisions, lookup_path, scored.count())

        run_stage_if_incomplete(self.spark, self.folder, "reviews", write_review_lookup)
        review_lookup = EventLookup.load(self.spark, lookup_path)

        def compute_monthly_totals(batch_df: DataFrame) -> DataFrame:
            new_frauds = checkpoint_rows(batch_df)
            return (
                review.with_month(
                    review_lookup.near(new_frauds).join(
                        new_frauds, "event_id", "left_semi"
                    )
                )
                .groupBy(*_QUEUE_KEYS)
                .agg(
                    count_if(is_reviewed).alias("caught_count"),
                    sum_where(is_reviewed, pence()).alias("caught_pence"),
                    count_if(~is_reviewed).alias("missed_count"),
                    sum_where(~is_reviewed, pence()).alias("missed_pence"),
                )
            )

        reported = reports.filter(isnotnull("reported_time")).select("event_id")
        return self._launch(
            build_running_totals_writer(
                reported, self._table(), _QUEUE_KEYS, compute_monthly_totals
            )
        )

    def result(self) -> DataFrame:
        """Return one row per model and month with at least one reported fraud."""
        return (
            self._table()
            .read()
            .select(
                "model_name",
                year_month(),
                "caught_count",
                pence_to_pounds("caught_pence").alias("prevented_fraud_loss"),
                "missed_count",
                pence_to_pounds("missed_pence").alias("fraud_loss"),
            )
        )

    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path)
