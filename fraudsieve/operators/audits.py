"""Data quality audits for undocumented codes, missing zip codes and referential integrity."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudsieve.functions.calendar import month_index, year_month
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.ordering import partition_salt

_TASK_ROWS = 500_000
_SHARDS = 256


def audit_entry_modes(labelled_df: DataFrame, entry_modes: DataFrame) -> DataFrame:
    """Report transaction volume and fraud metrics for every observed or documented entry mode."""
    observed_modes = labelled_df.groupBy("pos_entry_mode").agg(
        count("*").alias("txn_count"),
        count_if(is_fraud()).alias("fraud_count"),
        pence_to_pounds(sum_where(is_fraud(), pence())).alias("fraud_amount"),
    )
    documented_modes = entry_modes.select(
        "pos_entry_mode", "mode_name", lit(True).alias("documented")
    )
    return (
        documented_modes.join(observed_modes, "pos_entry_mode", "full")
        .fillna(
            {"documented": False, "txn_count": 0, "fraud_count": 0, "fraud_amount": 0.0}
        )
        .withColumn("fraud_rate", try_divide("fraud_count", "txn_count"))
    )


def audit_missing_zip_fraud(labelled_df: DataFrame) -> DataFrame:
    """Report volume, merchant count and fraud by entry mode and zip code status (absent, ``0`` or present)."""
    zip_code = col("merchant_zip")
    zip_kind = (
        when(zip_code.isNull(), "absent")
        .when(zip_code == "0", "zero")
        .otherwise("present")
    )
    return labelled_df.groupBy(zip_kind.alias("zip_kind"), "pos_entry_mode").agg(
        count("*").alias("txn_count"),
        count_distinct("merchant_id").alias("merchant_count"),
        count_if(is_fraud()).alias("fraud_count"),
        (count_if(is_fraud()) / count("*")).alias("fraud_rate"),
    )


def audit_join_integrity(
    transactions: DataFrame, linked: Mapping[str, DataFrame]
) -> DataFrame:
    """For each linked table, count the duplicates that would fan out a join and the unmatched keys it would drop.

    All tables are unioned and grouped by event, so the transactions are shuffled once. The grouping keys are
    nearly unique, so each aggregation's partition count scales with its row count to keep tasks small.
    """
    parallelism = transactions.sparkSession.sparkContext.defaultParallelism
    row_counts = [table.count() for table in (*linked.values(), transactions)]

    def repartition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
        return df.repartition(
            max(parallelism, math.ceil(row_count / _TASK_ROWS)), *keys
        )

    def count_event_rows(index: int, table: DataFrame) -> DataFrame:
        # Mitigate skew: _shard spreads an event's distinct rows across tasks, and _lane salts exact duplicates.
        keys = ["event_id", "_shard"]
        count_col = f"rows_{index}"
        row_count = row_counts[index]
        salted_df = table.withColumns(
            {
                "_shard": pmod(xxhash64(*table.columns), _SHARDS),
                "_lane": partition_salt(),
            }
        )
        partial_counts = (
            repartition_by_size(salted_df, row_count, *keys, "_lane")
            .groupBy(*salted_df.columns)
            .agg(count("*").alias(count_col))
        )
        distinct_df = (
            repartition_by_size(partial_counts, row_count, *keys)
            .groupBy(*table.columns, "_shard")
            .agg(F.sum(count_col).alias(count_col))
        )
        shard_counts = distinct_df.groupBy(*keys).agg(
            F.sum(count_col).alias(count_col), count("*").alias(f"versions_{index}")
        )
        return shard_counts.drop("_shard")

    def build_metrics(index: int, table_name: str) -> Column:
        row_count = col(f"rows_{index}")
        distinct_count = col(f"versions_{index}")
        has_transaction = isnotnull("stored")
        return struct(
            lit(table_name).alias("table_name"),
            coalesce(F.sum(row_count), lit(0)).alias("row_count"),
            coalesce(F.sum(row_count - distinct_count), lit(0)).alias(
                "repeated_row_count"
            ),
            count(row_count).alias("event_count"),
            count_if(distinct_count > 1).alias("multi_row_event_count"),
            count_if(row_count.isNotNull() & ~has_transaction).alias(
                "unmatched_event_count"
            ),
            count_if(row_count.isNull() & has_transaction).alias("uncovered_txn_count"),
        )

    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (count_event_rows(index, table) for index, table in enumerate(linked.values())),
        transactions.select("event_id", lit(1).alias("stored")),
    )
    sum_exprs = (F.sum(column).alias(column) for column in unioned_df.columns[1:])
    event_counts = (
        repartition_by_size(unioned_df, sum(row_counts), "event_id")
        .groupBy("event_id")
        .agg(*sum_exprs)
    )
    return event_counts.select(
        inline(
            array(*(build_metrics(index, name) for index, name in enumerate(linked)))
        )
    )


def monthly_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute monthly ingestion control totals: row count, total amount and missing zip code count."""
    return transactions.groupBy(year_month(month_index())).agg(
        count("*").alias("txn_count"),
        pence_to_pounds(F.sum(pence())).alias("txns_sum"),
        count_if(isnull("merchant_zip")).alias("missing_zip_count"),
    )
