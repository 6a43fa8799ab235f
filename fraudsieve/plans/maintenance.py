"""Incremental table updates for corrections, late-arriving reports and new categories.

Each merge writes only what changed, is idempotent, and leaves the table unchanged if it is
interrupted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from fraudsieve.operators.encoding import compare_encodings, extend_encoding
from fraudsieve.operators.labels import attach_labels, get_earliest_reports
from fraudsieve.operators.versions import get_latest_versions
from fraudsieve.schema import TRANSACTION_COLUMNS, TRANSACTION_FEED
from fraudsieve.sources.dictionaries import load_dictionary, save_dictionary
from fraudsieve.sources.tables import estimate_bucket_count
from fraudsieve.sources.upsert_table import UpsertTable


def open_transaction_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the current transactions table at ``path``. Upserts keep the highest ``message_id``; null ranks lowest."""
    return UpsertTable(spark, path, key="event_id", version="message_id")


def init_transaction_table(transactions: DataFrame, path: str) -> UpsertTable:
    """Initialize the current transactions table from historical rows, which get a null ``message_id``."""
    table = open_transaction_table(transactions.sparkSession, path)
    table.replace(transactions.select(*TRANSACTION_COLUMNS).to(TRANSACTION_FEED))
    return table


def merge_feed(table: UpsertTable, feed: DataFrame) -> None:
    """Upsert feed messages into the current transactions table. Order and batching do not affect the result."""
    table.upsert(get_latest_versions(feed.select(TRANSACTION_FEED.fieldNames())))


def open_labelled_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the labelled transactions table at ``path``."""
    return UpsertTable(spark, path, key="event_id")


def init_labelled_table(
    transactions: DataFrame, reports: DataFrame, path: str
) -> UpsertTable:
    """Write transactions labelled with the reports received so far. ``previous_flag`` records the initial label."""
    table = open_labelled_table(transactions.sparkSession, path)
    # Repartition by the join key so the join runs per bucket and shares its shuffle with the write.
    bucketed_df = transactions.repartition(
        estimate_bucket_count(transactions, *filter(None, [reports])), "event_id"
    )
    table.replace(
        attach_labels(bucketed_df, reports).withColumn(
            "previous_flag", col("is_fraud_flag")
        )
    )
    return table


def merge_reports(table: UpsertTable, reports: DataFrame) -> None:
    """Merge new reports into a labelled table, keeping the earliest report time and never clearing a fraud flag."""
    new_reports = get_earliest_reports(reports).withColumnRenamed(
        "reported_time", "_arrived"
    )
    needs_update = isnull("reported_time") | (col("_arrived") < col("reported_time"))
    updates = table.read().join(new_reports, "event_id").filter(needs_update)
    table.upsert(
        updates.withColumns(
            {"reported_time": col("_arrived"), "is_fraud_flag": lit(1)}
        ).drop("_arrived")
    )


def refresh_dictionary(
    source: str, new_rows: DataFrame, features: Sequence[str], destination: str
) -> DataFrame:
    """Update a saved dictionary's counts with new rows, and return a comparison of the old and new encodings.

    The result is saved as a new dictionary, because models trained on the old one still need it.
    """
    if source.rstrip("/") == destination.rstrip("/"):
        raise ValueError(
            "save the refreshed dictionary under a new path, so that the old one stays loadable"
        )
    old_dictionary = load_dictionary(new_rows.sparkSession, source)
    return compare_encodings(
        old_dictionary,
        save_dictionary(
            extend_encoding(old_dictionary, new_rows, features), destination
        ),
    )
