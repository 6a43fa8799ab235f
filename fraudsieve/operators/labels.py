"""Fraud labels. Reports list frauds only: a transaction is a fraud if it has a report with a non-null timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, try_divide, when

from fraudsieve.functions.calendar import calendar_parts, month_index, year_month
from fraudsieve.functions.hashing import uniform_draw

UNKNOWN_FLAG = -1


def fraud_flag() -> Column:
    """Return 1 where ``reported_time`` is not null, else 0."""
    return col("reported_time").isNotNull().cast("int")


def is_fraud() -> Column:
    """Return whether a row is labelled as fraud."""
    return col("is_fraud_flag") == 1


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest non-null ``reported_time`` for each event."""
    dated_reports = reports.filter(col("reported_time").isNotNull())
    return dated_reports.groupBy("event_id").agg(
        F.min("reported_time").alias("reported_time")
    )


def attach_labels(df: DataFrame, reports: DataFrame | None) -> DataFrame:
    """Add ``reported_time`` and ``is_fraud_flag`` without duplicating or dropping rows.

    If ``reports`` is None, labels are unknown and every flag is -1. An empty table means there was
    no fraud, so every flag is 0.
    """
    if reports is None:
        unknown_labels = {
            "reported_time": lit(None).cast("timestamp_ntz"),
            "is_fraud_flag": lit(UNKNOWN_FLAG),
        }
        return df.withColumns(unknown_labels)
    return df.join(get_earliest_reports(reports), "event_id", "left").withColumn(
        "is_fraud_flag", fraud_flag()
    )


def attach_dataset_flags(df: DataFrame, dataset: DataFrame) -> DataFrame:
    """Inner join to a model dataset to add its ``is_fraud_flag``. An unlabelled dataset fails the job."""
    flag = col("is_fraud_flag")
    validated_flag = when(flag.isin(0, 1), flag).otherwise(
        raise_error("the dataset was built without labels")
    )
    return df.join(
        dataset.select("event_id", validated_flag.alias("is_fraud_flag")), "event_id"
    )


def enrich_transactions(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the base table for analysis: transactions with calendar fields, labels and ``fraud_value``."""
    enriched_df = transactions.withColumns(
        {**calendar_parts(), "year_month": year_month(month_index())}
    )
    fraud_value = when(is_fraud(), col("transaction_amount")).otherwise(0.0)
    return attach_labels(enriched_df, reports).withColumn("fraud_value", fraud_value)


def sample_events(df: DataFrame, probability: float, salt: str = "sample") -> DataFrame:
    """Sample each event with the given probability. The sample is deterministic for a given salt."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability must lie in [0, 1], not {probability}")
    return df.filter(uniform_draw("event_id", salt) < probability)


def label_coverage(labelled: DataFrame, probability: float = 0.1) -> DataFrame:
    """Return one row with the percentage of a random sample that has a fraud report."""
    return sample_events(labelled, probability).agg(
        count("*").alias("sampled_count"),
        count("reported_time").alias("reported_count"),
        try_divide(100 * count("reported_time"), count("*")).alias("coverage_pct"),
    )
