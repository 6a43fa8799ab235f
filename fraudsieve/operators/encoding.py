"""Cumulative-frequency encoding of categorical features.

Categories are sorted by descending count, then by code point. Each is replaced by the cumulative
fraction of rows up to and including it: a, b, a, c, b, a gives a = 3/6, b = 5/6 and c = 1.

A dictionary is a lookup table of ``feature``, ``category``, ``row_count`` and ``encoded``. Nulls are
treated as the string ``NULL``, both when fitting and when applying.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    raise_error,
    struct,
)

from fraudsieve.operators.ordering import running_totals
from fraudsieve.operators.skew import salted_join
from fraudsieve.sources.scratch import BROADCAST_BYTES

NULL_CATEGORY = "NULL"

_ENTRY = ["feature", "category"]
_ENTRY_OVERHEAD_BYTES = 32
# Counts in a log-scale band differ by under 5%, and a trillion rows produce at most 640 bands.
_BANDS_PER_DOUBLING = 16


def _text(column: str) -> Column:
    """Cast a column to string. The name is escaped because export headers may contain dots or backticks."""
    return col(f"`{column.replace('`', '``')}`").cast("string")


def _category(column: str) -> Column:
    return coalesce(_text(column), lit(NULL_CATEGORY))


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    if not features:
        raise ValueError("name at least one feature to encode")
    value_columns = [
        _category(feature).alias(feature) for feature in dict.fromkeys(features)
    ]
    return df.unpivot(list(keep), value_columns, *_ENTRY)


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per feature and category, for all features in one pass."""
    return (
        _unpivot_categories(df, features)
        .groupBy(*_ENTRY)
        .agg(F.count("*").alias("row_count"))
    )


def encode_counts(counts: DataFrame) -> DataFrame:
    """Build an encoding dictionary from category counts."""
    totals = running_totals(
        counts, ["feature"], [desc("row_count"), "category"], ["row_count"]
    )
    encoded = col("running_row_count") / col("total_row_count")
    return totals.select(*_ENTRY, "row_count", encoded.alias("encoded"))


def fit_encoding(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit an encoding dictionary for one or more features."""
    return encode_counts(count_categories(df, features))


def extend_encoding(
    dictionary: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Update a dictionary incrementally. Equivalent to refitting on old and new rows, without reading the old rows."""
    saved_count = coalesce(
        "row_count", raise_error("a dictionary without counts cannot be extended")
    )
    counts = dictionary.select(*_ENTRY, saved_count.alias("row_count")).unionByName(
        count_categories(new_df, features)
    )
    return encode_counts(
        counts.groupBy(*_ENTRY).agg(F.sum("row_count").alias("row_count"))
    )


def compare_encodings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new count and encoding for each category in the new dictionary."""
    return (
        new.alias("new")
        .join(old.alias("old"), _ENTRY, "left")
        .select(
            *_ENTRY,
            coalesce("old.row_count", lit(0)).alias("old_count"),
            col("old.encoded").alias("old_encoded"),
            col("new.row_count").alias("new_count"),
            col("new.encoded").alias("new_encoded"),
        )
    )


def find_unseen_categories(
    feed: DataFrame, known_categories: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the feed's categories that are missing from ``known_categories`` (a dictionary or category counts)."""
    feed_categories = (
        _unpivot_categories(feed, features, keep=["event_id", "received_time"])
        .groupBy(*_ENTRY)
        .agg(
            count_distinct("event_id").alias("event_count"),
            F.min("received_time").alias("first_received_time"),
        )
    )
    return feed_categories.join(known_categories, _ENTRY, "left_anti")


def _get_feature_lookup(dictionary: DataFrame, feature: str) -> DataFrame:
    return dictionary.filter(col("feature") == feature).select(
        col("category").alias("_category"),
        col("encoded").alias("_encoded"),
        col("row_count").alias("count"),
    )


def _lookup_bytes_by_count(
    dictionary: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, int]]:
    """Estimate each feature's lookup size in bytes per band of similar counts, keyed by the band's maximum count."""
    band = floor(log2("row_count") * _BANDS_PER_DOUBLING)
    size_bytes = F.sum(octet_length("category") + _ENTRY_OVERHEAD_BYTES)
    bands = (
        dictionary.filter(col("feature").isin(*features))
        .groupBy("feature", band)
        .agg(F.max("row_count"), size_bytes)
    )
    band_sizes: dict[str, dict[int, int]] = {}
    for feature, _, max_count, band_bytes in bands.collect():
        band_sizes.setdefault(feature, {})[max_count or 0] = band_bytes
    return band_sizes


def _find_broadcast_count_threshold(
    bytes_by_count: Mapping[int, int], budget_bytes: int
) -> int:
    """Return the count above which a feature's entries fit in ``budget_bytes``."""
    for count in sorted(bytes_by_count, reverse=True):
        budget_bytes -= bytes_by_count[count]
        if budget_bytes < 0:
            return count
    return 0


def _encode_frequent_categories(
    df: DataFrame, frequent_lookup: DataFrame, feature: str
) -> tuple[DataFrame, DataFrame]:
    """Broadcast join the small ``frequent_lookup``. Return the matched rows encoded and the unmatched rows unchanged."""
    # Spark would otherwise infer this filter for the encoded branch only, preventing broadcast reuse across branches.
    lookup = broadcast(frequent_lookup.filter(isnotnull("_encoded")))
    joined_df = (
        df.withColumn("_category", _category(feature))
        .join(lookup, "_category", "left")
        .drop("_category")
    )
    encoded_df = joined_df.filter(isnotnull("_encoded")).withColumn(
        feature, col("_encoded")
    )
    return encoded_df.drop("_encoded"), joined_df.filter(isnull("_encoded")).drop(
        "_encoded"
    )


def apply_encoding(
    df: DataFrame,
    dictionary: DataFrame,
    features: Sequence[str],
    *,
    allow_unseen: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    fitted_on_rows: bool = False,
) -> DataFrame:
    """Replace each of ``features`` with its encoding.

    A feature missing from the dictionary raises an error. So does an unseen value, unless ``allow_unseen``
    is set, which encodes it as null. The dictionary is read several times, so pass a materialized one.
    Large dictionaries use a shuffle join that salts hot keys, whether or not they are in the dictionary.

    Set ``fitted_on_rows`` when ``df`` is also materialized and the dictionary was fitted on it, or on a
    random sample of it. The dictionary's counts then identify the frequent values. As many of those as fit
    in ``broadcast_bytes`` are broadcast, and only rows with rarer values are shuffled.
    """
    band_sizes = _lookup_bytes_by_count(dictionary, features)
    missing_features = [feature for feature in features if feature not in band_sizes]
    # Fitting on empty input gives an empty dictionary, which is still valid for empty input.
    if missing_features and not df.isEmpty():
        raise ValueError(f"no encoding dictionary for {', '.join(missing_features)}")
    lookup_bytes = {
        feature: sum(band_sizes.get(feature, {}).values()) for feature in features
    }
    small_features = [
        feature for feature in features if lookup_bytes[feature] <= broadcast_bytes
    ]

    def encode_feature(input_df: DataFrame, feature: str) -> DataFrame:
        lookup = _get_feature_lookup(dictionary, feature)
        input_df = input_df.withColumn("_category", _category(feature))
        if feature in small_features:
            input_df = input_df.join(
                broadcast(lookup.drop("count")), "_category", "left"
            )
        else:
            counts = (
                lookup
                if fitted_on_rows
                else df.groupBy(_category(feature).alias("_category")).count()
            )
            input_df = salted_join(
                input_df, lookup.drop("count"), "_category", "left", counts
            )
        error_message = concat(
            lit(f"the dictionary of {feature} lacks the value '"), "_category", lit("'")
        )
        encoded = (
            col("_encoded")
            if allow_unseen
            else coalesce("_encoded", raise_error(error_message))
        )
        return input_df.withColumn(feature, encoded).drop("_category", "_encoded")

    if not fitted_on_rows:
        return reduce(encode_feature, features, df)

    # After its first rare value, a row is shuffled for every remaining large feature, so the largest
    # dictionary, which has the most rare values, is joined last.
    large_features = sorted(
        (feature for feature in features if feature not in small_features),
        key=lookup_bytes.get,
    )
    frequent_df, shuffled_dfs = df, []
    for index, feature in enumerate(large_features):
        is_frequent = col("count") > _find_broadcast_count_threshold(
            band_sizes[feature], broadcast_bytes
        )
        frequent_lookup = (
            _get_feature_lookup(dictionary, feature).filter(is_frequent).drop("count")
        )
        frequent_df, rare_df = _encode_frequent_categories(
            frequent_df, frequent_lookup, feature
        )
        shuffled_dfs.append(
            reduce(encode_feature, [*small_features, *large_features[index:]], rare_df)
        )
    return reduce(
        DataFrame.union,
        shuffled_dfs,
        reduce(encode_feature, small_features, frequent_df),
    )


def unpivot_and_encode(
    df: DataFrame,
    dictionary: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
    *,
    fitted_on_rows: bool = False,
) -> DataFrame:
    """Return one row per input row and ``feature``, with the raw ``category`` and ``encoded`` (null if unseen).

    Set ``fitted_on_rows`` when the dictionary was fitted on ``df``, or on a random sample of it. The
    dictionary's counts then identify the hot keys, which avoids a second scan of ``df``.
    """
    category_map = map_from_arrays(
        lit(list(features)), array(*map(_text, features))
    ).cast("map<string, string>")
    unpivoted_df = df.select(*keep, explode(category_map).alias(*_ENTRY))
    join_key = struct("feature", _category("category").alias("category")).alias(
        "_entry"
    )
    lookup = dictionary.select(join_key, "encoded")
    counts = (
        dictionary.select(join_key, col("row_count").alias("count"))
        if fitted_on_rows
        else None
    )
    return salted_join(
        unpivoted_df.select("*", join_key), lookup, "_entry", "left", counts
    ).drop("_entry")
