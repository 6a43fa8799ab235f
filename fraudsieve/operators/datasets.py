"""Build numeric feature tables for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from fraudsieve.functions.calendar import calendar_parts
from fraudsieve.operators.encoding import apply_encoding, fit_encoding
from fraudsieve.operators.labels import attach_labels
from fraudsieve.operators.splits import ExperimentSplit, is_held_out
from fraudsieve.schema import EXTENDED_FEATURES, MODEL_FEATURES
from fraudsieve.sources.scratch import checkpoint_rows


def get_string_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> list[str]:
    """Return the string-typed columns in ``features``, which require an encoding dictionary."""
    return [
        f.name
        for f in df.schema
        if f.name in features and isinstance(f.dataType, StringType)
    ]


def with_features(
    transactions: DataFrame,
    encoding_df: DataFrame | None,
    features: Sequence[str] = MODEL_FEATURES,
    *,
    allow_unseen: bool = False,
) -> DataFrame:
    """Add calendar columns and replace string features with their encoded values, preserving other columns."""
    df = transactions.withColumns(calendar_parts())
    string_features = get_string_features(df, features)
    if not string_features:
        return df
    if encoding_df is None:
        raise ValueError(f"no encoding dictionary for {', '.join(string_features)}")
    return apply_encoding(df, encoding_df, string_features, allow_unseen=allow_unseen)


def build_model_dataset(
    transactions: DataFrame,
    reports: DataFrame | None,
    encoding_df: DataFrame | None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Build a dataset of ``event_id``, numeric features and ``is_fraud_flag`` (-1 if no reports are provided)."""
    labelled_df = attach_labels(
        with_features(transactions, encoding_df, features), reports
    )
    return labelled_df.select("event_id", *features, "is_fraud_flag")


def with_extended_features(labelled_df: DataFrame) -> DataFrame:
    """Add the nine features used in the exploratory study.

    The encoding dictionaries are fitted on all rows, including test rows, so there are no unseen categories.
    """
    encoding_df = checkpoint_rows(
        fit_encoding(labelled_df, get_string_features(labelled_df, EXTENDED_FEATURES))
    )
    return with_features(labelled_df, encoding_df, EXTENDED_FEATURES)


def build_experiment_dataset(
    labelled_df: DataFrame, split: ExperimentSplit = ExperimentSplit()
) -> DataFrame:
    """Build the nine-feature dataset for the exploratory study, marking held-out rows with ``is_test_flag``."""
    return with_extended_features(labelled_df).select(
        "event_id",
        "transaction_time",
        "txn_year",
        *EXTENDED_FEATURES,
        "is_fraud_flag",
        is_held_out(labelled_df, split).cast("int").alias("is_test_flag"),
    )
