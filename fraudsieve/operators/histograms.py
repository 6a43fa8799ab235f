"""Histograms of fraud and non-fraud transactions over shared bins, with a credible interval for each proportion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from fraudsieve.functions.beta import proportion_credible_interval
from fraudsieve.functions.calendar import calendar_parts
from fraudsieve.operators.profiles import unpivot_feature_stats
from fraudsieve.schema import MONEY_COLUMNS

PERIODIC_FEATURES = (
    "txn_month",
    "txn_day_of_month",
    "txn_day_of_week",
    "txn_hour",
    "txn_minute",
    "txn_second",
)

# Added at both ends of a range so that the minimum and maximum fall inside the outer bins.
_RANGE_PADDING = 1e-6


def periodic_histogram(
    labelled: DataFrame, features: Sequence[str] = PERIODIC_FEATURES
) -> DataFrame:
    """Count rows per class for every value of a calendar field, from 0 to the observed maximum."""
    binned_df = labelled.withColumns(calendar_parts()).unpivot(
        "is_fraud_flag", list(features), "feature", "bin"
    )
    return _histogram_with_intervals(binned_df, ["feature"], last_bin=F.max("bin"))


def continuous_histogram(
    labelled: DataFrame, features: Sequence[str] = MONEY_COLUMNS, bins: int = 99
) -> DataFrame:
    """Count rows per class in equal-width bins over each feature's full range. Nulls are excluded."""

    def build_bin_exprs(feature: str) -> list[Column]:
        low = F.min(feature) - _RANGE_PADDING
        high = F.max(feature) + _RANGE_PADDING
        return [low.alias("low"), ((high - low) / bins).alias("step")]

    bin_params = labelled.select(
        unpivot_feature_stats(
            {feature: build_bin_exprs(feature) for feature in features}
        )
    )
    bin_index = floor(try_divide(col("value") - col("low"), "step"))
    binned_df = (
        labelled.unpivot("is_fraud_flag", list(features), "feature", "value")
        .filter(col("value").isNotNull())
        .join(broadcast(bin_params), "feature")
        .withColumn("bin", least(bin_index, lit(bins - 1)).cast("int"))
    )
    return _histogram_with_intervals(
        binned_df, ["feature", "low", "step"], last_bin=lit(bins - 1)
    ).select(
        "feature",
        "is_fraud_flag",
        "bin",
        (col("low") + (col("bin") + 0.5) * col("step")).alias("bin_mid"),
        "row_count",
        "lower_share",
        "upper_share",
    )


def _histogram_with_intervals(
    binned_df: DataFrame, group_keys: Sequence[str], last_bin: Column
) -> DataFrame:
    """Count rows per class and bin, zero-fill the empty bins of both classes, and add credible intervals."""
    bin_key = struct("is_fraud_flag", "bin")
    class_total = F.sum("row_count").over(
        Window.partitionBy(*group_keys, "is_fraud_flag")
    )
    return (
        binned_df.groupBy(*group_keys, "is_fraud_flag", "bin")
        .count()
        .groupBy(*group_keys)
        .agg(
            map_from_entries(collect_list(struct(bin_key, "count"))).alias("counts"),
            last_bin.alias("last"),
        )
        .withColumn("is_fraud_flag", explode(lit([0, 1])))
        .withColumn("bin", explode(sequence(lit(0), "last")))
        .withColumn("row_count", coalesce(try_element_at("counts", bin_key), lit(0)))
        .withColumn("band", proportion_credible_interval("row_count", class_total))
        .withColumns(
            {"lower_share": col("band.lower"), "upper_share": col("band.upper")}
        )
        .drop("counts", "last", "band")
    )
