"""Baseline review strategies that use no model: random sampling and ranking by amount."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    pandas_udf,
    sequence,
    stddev_pop,
    try_divide,
    xxhash64,
)

from fraudsieve import defaults
from fraudsieve.functions.calendar import year_and_month, year_month
from fraudsieve.functions.money import pence, pence_to_pounds
from fraudsieve.operators import review
from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.ordering import number_rows
from fraudsieve.sources.scratch import checkpoint_rows


def hash_review_ledger(
    labelled_df: DataFrame, capacity: int, salt: str = defaults.REVIEW_SALT
) -> DataFrame:
    """Build the ledger for a reproducible random review, adding ``rel_month`` (offset from the first month)."""
    randomized_df = review.with_random_order(
        review.materialize_ledger_inputs(labelled_df), salt
    )
    ledger = checkpoint_rows(
        review.build_ordered_ledger(randomized_df, capacity, ["random_order"])
    )
    first_month = ledger.agg(F.min("month_index")).scalar()
    return ledger.withColumn("rel_month", col("month_index") - first_month)


def hash_review_months(ledger: DataFrame) -> DataFrame:
    """Report the fraud caught and missed per month from a random review ledger."""
    year, month = year_and_month(col("month_index"))
    return ledger.select(
        year.alias("txn_year"),
        month.alias("txn_month"),
        "txn_count",
        pence_to_pounds("txn_pence").alias("full_txn_amount"),
        pence_to_pounds("fraud_pence").alias("fraud_txn_amount"),
        pence_to_pounds(review.missed_pence()).alias(
            "fraud_txn_amount_after_random_investigation"
        ),
        "fraud_count",
        col("caught_count").alias("tp_count"),
        (col("reviewed_count") - col("caught_count")).alias("fp_count"),
        "rel_month",
    )


def loss_fractions(ledger: DataFrame) -> DataFrame:
    """Compute fraud as a percentage of monthly turnover before and after review, and the mean post-review fraction."""
    post_review_fraction = try_divide(review.missed_pence(), "txn_pence")
    return ledger.select(
        "rel_month",
        (100 * try_divide("fraud_pence", "txn_pence")).alias("full_loss_pct"),
        (100 * post_review_fraction).alias("loss_after_review_pct"),
        ledger.agg(avg(post_review_fraction))
        .scalar()
        .alias("mean_loss_fraction_after_review"),
    )


def loss_totals(ledger: DataFrame) -> DataFrame:
    """Return one row with total fraud loss before and after review. A negative change means reviews reduce loss."""
    loss_before = coalesce(F.sum("fraud_pence"), lit(0.0))
    loss_after = coalesce(F.sum(review.missed_pence()), lit(0.0))
    return ledger.agg(
        pence_to_pounds(loss_before).alias("full_fraud_amount"),
        pence_to_pounds(loss_after).alias("fraud_amount_after_review"),
        pence_to_pounds(loss_after - loss_before).alias("delta_amount"),
        try_divide(100 * (loss_after - loss_before), loss_before).alias("change_pct"),
    )


def evaluate_amount_baseline(labelled_df: DataFrame, capacity: int) -> DataFrame:
    """Compare the monthly loss prevented by reviewing the largest transactions with the random baseline."""
    ledger = review.build_ordered_ledger(
        review.materialize_ledger_inputs(labelled_df),
        capacity,
        review.descending_review_order("transaction_amount"),
    )
    return ledger.select(
        year_month(),
        "txn_count",
        pence_to_pounds("fraud_pence").alias("full_fraud_sum"),
        pence_to_pounds("caught_pence").alias("prevented_fraud_loss"),
        pence_to_pounds("random_pence").alias("baseline_prevented_fraud_loss"),
        try_divide("caught_pence", "random_pence").alias("relative_prevented_loss"),
    )


def resample_reviews(
    labelled_df: DataFrame,
    capacity: int,
    num_draws: int = defaults.RESAMPLES,
    group_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Simulate ``num_draws`` independent reviews per month, each sampled uniformly without replacement.

    Return one row per month with ``txn_count``, ``fraud_pence``, and the mean (``random_pence``) and
    population standard deviation (``random_pence_sd``) of the fraud value caught.

    Non-fraud rows contribute no value and are interchangeable. Fraud rows therefore get each month's
    lowest row numbers, each draw samples row numbers, and only those belonging to fraud rows are
    joined back. This keeps the sampling cost independent of the number of transactions.
    """
    if num_draws < 1:
        raise ValueError(f"at least one draw is needed, not {num_draws}")
    keys = [*group_cols, "month_index"]
    df = review.with_month(labelled_df)
    fraud_df = df.where(is_fraud()).select(*keys, "event_id", pence().alias("_pence"))
    numbered_fraud_df = number_rows(fraud_df, keys, ["event_id"], "_seat")
    fraud_totals = numbered_fraud_df.groupBy(*keys).agg(
        count("*").alias("fraud_count"), F.sum("_pence").alias("fraud_pence")
    )
    monthly_totals = (
        df.groupBy(*keys)
        .agg(count("*").alias("txn_count"))
        .join(fraud_totals, keys, "left")
        .fillna(0, ["fraud_count", "fraud_pence"])
    )
    sampled_row_numbers = _sample_fraud_review_count(
        xxhash64(lit(seed), "month_index", "_draw"), capacity
    )
    month_cols = [*keys, "txn_count", "fraud_pence"]
    return (
        monthly_totals.withColumn("_draw", explode(sequence(lit(1), lit(num_draws))))
        .withColumn("_seat", explode_outer(sampled_row_numbers))
        .join(numbered_fraud_df, [*keys, "_seat"], "left")
        .groupBy(*month_cols, "_draw")
        .agg(coalesce(F.sum("_pence"), lit(0.0)).alias("_caught"))
        # Aggregate the draws in a fixed order so floating-point results are reproducible.
        .repartition(*keys)
        .sortWithinPartitions("_draw")
        .groupBy(*month_cols)
        .agg(
            avg("_caught").alias("random_pence"),
            stddev_pop("_caught").alias("random_pence_sd"),
        )
    )


def random_review_losses(
    labelled_df: DataFrame, capacity: int, num_draws: int = defaults.RESAMPLES
) -> DataFrame:
    """Compute the mean and standard deviation of each month's fraud loss over ``num_draws`` random reviews."""
    return resample_reviews(labelled_df, capacity, num_draws).select(
        year_month(),
        "txn_count",
        pence_to_pounds("fraud_pence").alias("full_fraud_sum"),
        pence_to_pounds(review.random_review_missed_pence()).alias("mean_loss"),
        pence_to_pounds("random_pence_sd").alias("loss_sd"),
    )


def resampled_ledger(
    scored_df: DataFrame,
    capacity: int,
    num_draws: int,
    group_cols: Sequence[str] = review.MODEL_KEYS,
) -> DataFrame:
    """Build a score-ranked ledger whose random baseline is the mean of ``num_draws`` samples, not the expected value."""
    keys = [*group_cols, "month_index"]
    input_df = review.materialize_ledger_inputs(scored_df, *group_cols, "score")
    baseline_df = resample_reviews(input_df, capacity, num_draws, group_cols).select(
        *keys, "random_pence"
    )
    ledger = review.build_ledger_from_queue(
        input_df,
        review.build_review_queue(input_df, capacity, group_cols),
        capacity,
        group_cols,
    )
    return ledger.drop("random_pence").join(baseline_df, keys)


def _sample_fraud_review_count(seed: Column, capacity: int) -> Column:
    @pandas_udf("array<long>")
    def sample_fraud_row_numbers(
        seeds: pd.Series, txn_counts: pd.Series, fraud_counts: pd.Series
    ) -> pd.Series:
        def draw_sample(draw_seed: int, txn_count: int, fraud_count: int) -> np.ndarray:
            rng = np.random.default_rng(draw_seed % 2**64)
            row_numbers = 1 + rng.choice(
                txn_count, min(capacity, txn_count), replace=False, shuffle=False
            )
            return row_numbers[row_numbers <= fraud_count]

        return pd.Series(
            list(map(draw_sample, seeds, txn_counts, fraud_counts)), dtype=object
        )

    return sample_fraud_row_numbers(seed, "txn_count", "fraud_count")
