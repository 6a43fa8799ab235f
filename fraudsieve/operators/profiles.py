"""Column profiling. Each profile covers all its columns in one pass and treats null as a separate category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fraudsieve.functions.beta import proportion_credible_interval
from fraudsieve.functions.calendar import calendar_parts
from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.ordering import partition_salt, top_k
from fraudsieve.operators.skew import salted_join
from fraudsieve.schema import CATEGORICAL_COLUMNS
from fraudsieve.sources.scratch import checkpoint_rows, stored

CANDIDATE_FEATURES = (
    *CATEGORICAL_COLUMNS,
    "available_cash",
    "txn_month",
    "txn_day_of_month",
    "txn_day_of_week",
    "txn_hour",
)

_CATEGORY_KEYS = ("feature", "category")


def unpivot_feature_stats(stats_by_feature: Mapping[str, Sequence[Column]]) -> Column:
    """Return a generator expression that unpivots per-feature statistics into one row per feature."""
    structs = [
        struct(lit(feature).alias("feature"), *columns)
        for feature, columns in stats_by_feature.items()
    ]
    return inline(array(*structs))


def missingness(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the nulls in each column. Empty strings, whitespace and ``0`` do not count as missing."""
    stats = {
        column: [
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("missing_count"),
        ]
        for column in columns or rows.columns
    }
    percentage = try_divide(100 * col("missing_count"), "row_count")
    return rows.select(unpivot_feature_stats(stats)).withColumn(
        "missing_pct", percentage
    )


def category_sizes(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count the rows per feature and category as ``per_cat_count``."""
    categories = rows.unpivot([], list(features), *_CATEGORY_KEYS)
    return categories.groupBy(*_CATEGORY_KEYS).agg(count("*").alias("per_cat_count"))


def category_profile(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the row count and exact distinct event count per category. An event may have several rows.

    Only duplicated events need to be grouped by id. All other rows are counted directly, so they are
    partially aggregated before the shuffle.
    """
    # Materializing gives Spark the size of the duplicate set, so it can broadcast it when small.
    duplicate_counts = stored(rows.groupBy("event_id").count().filter("count > 1"))
    # The partition salt distinguishes exact duplicates, so they also spread across salt buckets.
    salted_df = rows.select("event_id", *features, partition_salt().alias("_task"))
    duplicate_ids = duplicate_counts.select(
        "event_id", col("event_id").alias("repeated_id")
    )
    event_count = when(isnull("repeated_id"), col("count")).otherwise(1)
    return (
        salted_join(
            salted_df, duplicate_ids, "event_id", "left", counts=duplicate_counts
        )
        .unpivot("repeated_id", list(features), *_CATEGORY_KEYS)
        .groupBy(*_CATEGORY_KEYS, "repeated_id")
        .count()
        .groupBy(*_CATEGORY_KEYS)
        .agg(
            F.sum(event_count).alias("distinct_per_cat_count"),
            F.sum("count").alias("per_cat_count"),
        )
    )


def category_cardinality(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the exact number of distinct non-null values of each feature."""
    categories = category_sizes(rows, features).filter(col("category").isNotNull())
    stats = {
        feature: [count_if(col("feature") == feature).alias("category_count")]
        for feature in features
    }
    return categories.select(unpivot_feature_stats(stats))


def top_categories(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS, limit: int = 10
) -> DataFrame:
    """Return the most frequent categories of each feature. Ties are broken by code point, nulls first."""
    order = [desc("per_cat_count"), asc_nulls_first("category")]
    top_df = top_k(
        category_sizes(rows, features), ["feature"], order, limit, "category_rank"
    )
    return top_df.select("feature", "category_rank", "category", "per_cat_count")


def category_size_histogram(
    rows: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS, bins: int = 20
) -> DataFrame:
    """Build a histogram of each feature's category sizes with ``bins`` equal-width bins.

    The last bin includes its right edge. If all sizes are equal, the range is padded by 0.5 on each side.
    """
    # N rows produce at most sqrt(2N) distinct sizes, so each feature's window partition fits in one task.
    sizes = (
        category_sizes(rows, features)
        .groupBy("feature", col("per_cat_count").alias("size"))
        .count()
    )
    feature_window = Window.partitionBy("feature")
    min_size = F.min("size").over(feature_window)
    max_size = F.max("size").over(feature_window)
    padding = when(min_size == max_size, 0.5).otherwise(0.0)
    low = col("low")
    width = col("width")
    bin_index = col("bin")
    assigned_bin = least(floor(bins * (col("size") - low) / width), lit(bins - 1)).cast(
        "int"
    )
    return (
        sizes.withColumns(
            {"low": min_size - padding, "width": max_size - min_size + 2 * padding}
        )
        .groupBy("feature", "low", "width", assigned_bin.alias("own_bin"))
        .agg(F.sum("count").alias("count"))
        .groupBy("feature", "low", "width")
        .agg(map_from_entries(collect_list(struct("own_bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            "feature",
            "bin",
            (low + bin_index * width / bins).alias("bin_low"),
            (low + (bin_index + 1) * width / bins).alias("bin_high"),
            coalesce(try_element_at("counts", bin_index), lit(0)).alias(
                "category_count"
            ),
        )
    )


def category_class_counts(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count fraud (``target_count``) and non-fraud rows per category, and add the total for each class."""
    # Adding 0.0 normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    normalized_doubles = {
        name: col(name) + 0.0 for name, dtype in labelled.dtypes if dtype == "double"
    }
    values = [
        normalized_doubles.get(feature, col(feature)).cast("string").alias(feature)
        for feature in features
    ]
    counts = checkpoint_rows(
        labelled.unpivot("is_fraud_flag", values, *_CATEGORY_KEYS)
        .groupBy(*_CATEGORY_KEYS)
        .agg(
            count_if(~is_fraud()).alias("non_target_count"),
            count_if(is_fraud()).alias("target_count"),
        )
    )
    feature_totals = counts.groupBy("feature").agg(
        F.sum("non_target_count").alias("non_target_total"),
        F.sum("target_count").alias("target_total"),
    )
    return counts.join(broadcast(feature_totals), "feature")


def category_class_bands(
    labelled: DataFrame, features: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return each category's counts per class, with credible intervals for its share of each class."""
    classes = ("non_target", "target")
    return (
        category_class_counts(labelled, features)
        .withColumns(
            {
                name: proportion_credible_interval(f"{name}_count", f"{name}_total")
                for name in classes
            }
        )
        .select(
            *_CATEGORY_KEYS,
            (col("non_target_count") + col("target_count")).alias(
                "distinct_per_cat_count"
            ),
            "non_target_count",
            "target_count",
            *(
                col(f"{name}.{bound}").alias(f"{name}_{bound}")
                for name in classes
                for bound in ("lower", "upper")
            ),
        )
    )


def class_separation(
    labelled: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute the total variation distance between each feature's fraud and non-fraud distributions.

    The distance is 0 for identical distributions, 1 if they share no category, and null if either class is empty.
    """
    share_diff = try_divide("target_count", "target_total") - try_divide(
        "non_target_count", "non_target_total"
    )

    def build_stats(feature: str) -> list[Column]:
        matches_feature = col("feature") == feature
        distance = F.sum(when(matches_feature, F.abs(share_diff))) / 2
        clamped_distance = when(distance > 1, 1.0).otherwise(distance)
        return [
            count_if(matches_feature).alias("category_count"),
            clamped_distance.alias("separation"),
        ]

    counts = category_class_counts(labelled.withColumns(calendar_parts()), features)
    return counts.select(
        unpivot_feature_stats({feature: build_stats(feature) for feature in features})
    )
