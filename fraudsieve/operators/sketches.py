"""Approximate column profiles that shuffle fixed-size sketches instead of raw categories or values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from fraudsieve.functions.calendar import month_index, year_month
from fraudsieve.operators.ordering import partition_salt
from fraudsieve.operators.profiles import unpivot_feature_stats
from fraudsieve.schema import CATEGORICAL_COLUMNS, MONEY_COLUMNS

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# The KLL sketch is exact up to this many values. Beyond that, the rank error is at most about 0.02%.
_KLL_SIZE = 2**14


def approximate_quantiles(
    df: DataFrame, groups: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's ``value_count`` and approximate ``quantiles`` at the given ``probabilities``.

    Each task builds its own sketches, which are merged per salt bucket and then per group. Nulls are excluded.
    """
    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE)
    return (
        df.filter(isnotnull(column))
        .withColumn("_lane", partition_salt())
        .groupBy(*groups, "_lane")
        .agg(
            count("*").alias("count"),
            kll_sketch_agg_double(column, _KLL_SIZE).alias("sketch"),
        )
        .groupBy(*groups)
        .agg(
            F.sum("count").alias("value_count"),
            kll_sketch_get_quantile_double(
                merged_sketch, lit(list(probabilities))
            ).alias("quantiles"),
        )
    )


def monthly_cardinality(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Estimate the distinct count of each feature, per month and overall (period ``all``)."""
    # Hash the values first: the HLL sketch skips empty strings, which count as values here.
    hashes = [
        when(isnotnull(feature), xxhash64(feature)).alias(feature)
        for feature in features
    ]

    def build_sketch(feature: str) -> Column:
        sketch = hll_sketch_agg(feature, _HLL_PRECISION)
        return struct(count(feature).alias("count"), sketch.alias("values")).alias(
            feature
        )

    def merge_sketches(feature: str) -> list[Column]:
        return [
            F.sum(f"{feature}.count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg(f"{feature}.values")).alias(
                "category_estimate"
            ),
        ]

    return (
        df.select(
            month_index().alias("month_index"), partition_salt().alias("_lane"), *hashes
        )
        .groupBy("month_index", "_lane")
        .agg(*map(build_sketch, features))
        .withColumn("period", explode(array(year_month(), lit("all"))))
        .groupBy("period")
        .agg(
            unpivot_feature_stats(
                {feature: merge_sketches(feature) for feature in features}
            )
        )
        .select("feature", "period", "value_count", "category_estimate")
    )


def frequent_categories(
    df: DataFrame,
    features: Sequence[str] = CATEGORICAL_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return all categories with at least ``min_share`` of the rows, and none with less than half that share.

    Counts are estimated with a frequent-items sketch, with an error below ``min_share / 5`` of the row count.
    """
    max_items_tracked = lit(round(20 / min_share))
    num_candidates = lit(round(2 / min_share))
    sketches = {
        feature: [
            call_function(
                "approx_top_k_accumulate", col(feature), max_items_tracked
            ).alias("sketch")
        ]
        for feature in features
    }
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, num_candidates)
    return (
        df.withColumn("_lane", partition_salt())
        .groupBy("_lane")
        .agg(count("*").alias("_rows"), unpivot_feature_stats(sketches))
        .groupBy("feature")
        .agg(F.sum("_rows").alias("_rows"), top_items.alias("leaders"))
        .select("feature", "_rows", inline("leaders"))
        .filter(isnotnull("item") & (col("count") >= 0.75 * min_share * col("_rows")))
        .select(
            "feature",
            col("item").alias("category"),
            col("count").alias("estimated_count"),
        )
    )


def class_quantiles(
    labelled: DataFrame,
    features: Sequence[str] = MONEY_COLUMNS,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate the percentiles of each feature for fraud and non-fraud rows. Nulls are excluded."""
    values = labelled.unpivot("is_fraud_flag", list(features), "feature", "value")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        approximate_quantiles(
            values, ["feature", "is_fraud_flag"], "value", probabilities
        )
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("feature", "is_fraud_flag", "percentile", "value_count", "estimate")
    )
