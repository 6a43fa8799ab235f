"""Fraud reporting lag. Lags count calendar boundaries crossed, and may be negative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fraudsieve.functions.calendar import (
    count_calendar_boundaries,
    month_index,
    year_month,
)
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators.labels import is_fraud


def _frauds_with_lags(labelled: DataFrame) -> DataFrame:
    lags = count_calendar_boundaries(col("transaction_time"), col("reported_time"))
    return labelled.filter(is_fraud()).withColumns(
        {f"difference_{unit}": lag for unit, lag in lags.items()}
    )


def report_lag(labelled: DataFrame) -> DataFrame:
    """Return each fraud's reporting lag in four units, and its offset in hours from the earliest transaction overall."""
    start_time = labelled.agg(F.min("transaction_time")).scalar()
    since_start = count_calendar_boundaries(col("_start"), col("transaction_time"))
    return (
        _frauds_with_lags(labelled)
        .withColumn("_start", start_time)
        .select(
            "event_id",
            "transaction_time",
            "reported_time",
            since_start["hours"].alias("hours_since_min"),
            "difference_months",
            "difference_days",
            "difference_hours",
            "difference_minutes",
        )
    )


def report_lag_audit(labelled: DataFrame) -> DataFrame:
    """Return one row with the count of reports whose lag in hours is negative, and the minimum and maximum lag."""
    is_invalid = col("difference_hours") < 0
    return _frauds_with_lags(labelled).agg(
        count("*").alias("record_count"),
        count_if(is_invalid).alias("invalid_count"),
        count_if(is_invalid & (col("difference_days") == 0)).alias(
            "same_day_invalid_count"
        ),
        F.min("difference_hours").alias("min_lag_hours"),
        F.max("difference_hours").alias("max_lag_hours"),
    )


def get_earliest_frauds(labelled: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest frauds by transaction time, numbered from 1 in ``row_order``."""
    earliest_frauds = (
        labelled.filter(is_fraud()).orderBy("transaction_time", "event_id").limit(limit)
    )
    fraud_struct = struct(
        "transaction_time", "event_id", "reported_time", "transaction_amount"
    )
    return earliest_frauds.select(
        posexplode(sort_array(collect_list(fraud_struct)))
    ).select(
        (col("pos") + 1).alias("row_order"),
        "col.event_id",
        "col.transaction_time",
        "col.reported_time",
        "col.transaction_amount",
    )


def label_maturity(
    labelled: DataFrame, wait_days: Sequence[int] = (0, 7, 30, 60, 90)
) -> DataFrame:
    """Compute how much of each month's fraud is reported within each of ``wait_days``."""
    is_reported = col("difference_days") <= col("wait_days")
    return (
        _frauds_with_lags(labelled)
        .withColumn("year_month", year_month(month_index()))
        .withColumn("wait_days", explode(lit(list(wait_days))))
        .groupBy("year_month", "wait_days")
        .agg(
            count("*").alias("fraud_count"),
            pence_to_pounds(F.sum(pence())).alias("fraud_amount"),
            count_if(is_reported).alias("known_count"),
            pence_to_pounds(sum_where(is_reported, pence())).alias("known_amount"),
            (count_if(is_reported) / count("*")).alias("known_share"),
        )
    )
