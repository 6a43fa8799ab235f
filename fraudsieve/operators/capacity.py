"""Capacity planning: prevented fraud loss as a function of monthly review capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, min_by, sequence

from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators import review
from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.ordering import running_totals


def capacity_sweep(scored_df: DataFrame, max_capacity: int) -> DataFrame:
    """Compute the fraud caught by each model at every monthly capacity from 1 to ``max_capacity``.

    The review queue is built once at the maximum capacity; smaller capacities use a prefix of it.
    """
    if max_capacity < 1:
        raise ValueError(f"the largest capacity must be at least 1, not {max_capacity}")
    scored_df = review.materialize_ledger_inputs(scored_df, "model_name", "score")
    keys = ["model_name", "monthly_capacity"]
    reviewed_count = least("monthly_capacity", "txn_count")
    baseline_df = (
        review.with_month(scored_df)
        .groupBy("model_name", "month_index")
        .agg(
            count("*").alias("txn_count"),
            sum_where(is_fraud(), pence()).alias("fraud_pence"),
        )
        .withColumn("monthly_capacity", explode(sequence(lit(1), lit(max_capacity))))
        .groupBy(*keys)
        .agg(
            F.sum(reviewed_count).alias("reviewed_count"),
            F.sum(review.expected_random_catch(reviewed_count)).alias("random_pence"),
        )
    )
    marginal_gains = (
        review.build_review_queue(scored_df, max_capacity)
        .filter(is_fraud())
        .groupBy("model_name", col("review_rank").alias("monthly_capacity"))
        .agg(count("*").alias("gained_count"), F.sum(pence()).alias("gained_pence"))
    )
    cumulative_window = Window.partitionBy("model_name").orderBy("monthly_capacity")
    return (
        baseline_df.join(marginal_gains, keys, "left")
        .fillna(0, ["gained_count", "gained_pence"])
        .select(
            *keys,
            "reviewed_count",
            F.sum("gained_count").over(cumulative_window).alias("caught_count"),
            pence_to_pounds(F.sum("gained_pence").over(cumulative_window)).alias(
                "prevented_fraud_loss"
            ),
            pence_to_pounds("random_pence").alias("baseline_prevented_fraud_loss"),
        )
    )


def capacity_for_target(
    scored_df: DataFrame, target_pcts: Sequence[int] = (50, 70, 90)
) -> DataFrame:
    """Find the minimum monthly capacity at which each model prevents each target percentage of fraud value.

    Refunds can reduce prevented loss as capacity grows, so the first capacity to reach a target is used.
    Models whose total fraud value is not positive are omitted.
    """
    marginal_gains = (
        review.rank_monthly(
            scored_df.select("model_name", "score", *review.LEDGER_INPUT_COLUMNS)
        )
        .filter(is_fraud())
        .groupBy("model_name", "review_rank")
        .agg(F.sum(pence()).alias("pence"))
    )
    prevented_pence = col("running_pence")
    total_pence = col("total_pence")
    return (
        running_totals(marginal_gains, ["model_name"], ["review_rank"], ["pence"])
        .withColumn("target_pct", explode(lit(list(target_pcts))))
        .filter(
            (total_pence > 0)
            & (prevented_pence * 100 >= total_pence * col("target_pct"))
        )
        .groupBy("model_name", "target_pct")
        .agg(
            F.min("review_rank").alias("monthly_capacity"),
            pence_to_pounds(min_by(prevented_pence, "review_rank")).alias(
                "prevented_fraud_loss"
            ),
            pence_to_pounds(F.max(total_pence)).alias("full_fraud"),
        )
    )
