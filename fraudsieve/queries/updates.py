"""Queries that incrementally update stored results through batch merges or streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudsieve.defaults import VALIDATE_CAPACITY
from fraudsieve.functions.calendar import month_index, year_month
from fraudsieve.operators import versions
from fraudsieve.plans import maintenance, stages
from fraudsieve.plans.scoring import Scorer
from fraudsieve.queries.preparation import labelled_history
from fraudsieve.schema import CATEGORICAL_COLUMNS
from fraudsieve.sources.scratch import new_scratch_folder
from fraudsieve.sources.tables import Tables
from fraudsieve.streaming.feed import (
    FeedIngest,
    FeedLabelling,
    FeedQuality,
    FeedScoring,
)
from fraudsieve.streaming.reviews import LiveFraudLosses, LiveReviewQueues


def merge_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, upsert the feed into it and return each event with its change type."""
    tables = Tables(spark, data_dir)
    table = maintenance.init_transaction_table(
        tables.transactions, new_scratch_folder(spark, "history")
    )
    maintenance.merge_feed(table, tables.feed)
    return versions.with_change_type(table.read_with_snapshot())


def apply_late_reports(
    spark: SparkSession, data_dir: str, built_at: str = "2024-02-01 00:00:00"
) -> DataFrame:
    """Write the history labelled as of ``built_at``, then merge in late-arriving fraud reports."""
    tables = Tables(spark, data_dir)
    is_before_build = col("reported_time") < lit(built_at).cast("timestamp_ntz")
    history = tables.transactions.select(
        "event_id", year_month(month_index()), "transaction_amount"
    )
    table = maintenance.init_labelled_table(
        history,
        tables.reports.filter(is_before_build),
        new_scratch_folder(spark, "labelled"),
    )
    maintenance.merge_reports(table, tables.reports.filter(~is_before_build))
    return table.read().select(
        *history.columns, "reported_time", "previous_flag", "is_fraud_flag"
    )


def refresh_encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dictionary fitted on the history, update its counts with new feed events and return encoding changes."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_folder(spark, "encoding")
    stages.fit_dictionary(
        spark, tables.transactions, CATEGORICAL_COLUMNS, f"{folder}/old"
    )
    new_events = versions.find_new_events(tables.transactions, tables.feed)
    return maintenance.refresh_dictionary(
        f"{folder}/old", new_events, CATEGORICAL_COLUMNS, f"{folder}/new"
    )


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table that holds the latest version of each event."""
    job = FeedIngest(spark, new_scratch_folder(spark, "feed-ingest"))
    job.start(Tables(spark, data_dir).stream("transaction_feed")).awaitTermination()
    return job.result()


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the main model on the history, then score each message in the streaming feed."""
    folder = new_scratch_folder(spark, "feed-scoring")
    Scorer.fit(labelled_history(spark, data_dir)).save(f"{folder}/scorer")
    job = FeedScoring(spark, folder)
    job.start(
        Tables(spark, data_dir).stream("transaction_feed"), f"{folder}/scorer"
    ).awaitTermination()
    return job.result()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the streaming feed with fraud reports from a second stream, regardless of arrival order."""
    tables = Tables(spark, data_dir)
    job = FeedLabelling(spark, new_scratch_folder(spark, "feed-labelling"))
    job.start(
        tables.stream("transaction_feed"), tables.stream("fraud_reports")
    ).awaitTermination()
    return job.result()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the streaming feed's daily volume, lateness, missing zip codes and undocumented entry modes."""
    tables = Tables(spark, data_dir)
    job = FeedQuality(spark, new_scratch_folder(spark, "feed-quality"))
    job.start(
        tables.stream("transaction_feed"), tables.read("entry_modes")
    ).awaitTermination()
    return job.result()


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each month's top-120 review queue from a stream of scores."""
    tables = Tables(spark, data_dir)
    job = LiveReviewQueues(spark, new_scratch_folder(spark, "review-queues"))
    job.start(
        tables.stream("predictions"), tables.transactions, VALIDATE_CAPACITY
    ).awaitTermination()
    return job.result()


def stream_monthly_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each month's prevented and incurred fraud losses from a stream of fraud reports."""
    tables = Tables(spark, data_dir)
    job = LiveFraudLosses(spark, new_scratch_folder(spark, "fraud-losses"))
    job.start(
        tables.stream("fraud_reports"),
        tables.predictions,
        tables.transactions,
        VALIDATE_CAPACITY,
    ).awaitTermination()
    return job.result()
