"""Pipeline stages after ingestion: dictionary fitting, dataset building, training, scoring and evaluation.

Each stage takes table paths (or DataFrames), writes one output and can be run independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve import defaults
from fraudsieve.operators import review
from fraudsieve.operators.baselines import resampled_ledger
from fraudsieve.operators.datasets import build_model_dataset
from fraudsieve.operators.encoding import fit_encoding
from fraudsieve.operators.labels import attach_dataset_flags
from fraudsieve.operators.models import TrainingSet, model_config, with_score
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.schema import MODEL_FEATURES
from fraudsieve.sources.artifacts import (
    load_model,
    read_summaries,
    save_model,
    write_summaries,
)
from fraudsieve.sources.dictionaries import load_dictionary, save_dictionary
from fraudsieve.sources.tables import TableSource, resolve_table, write_table


def fit_dictionary(
    spark: SparkSession,
    source: TableSource,
    features: Sequence[str],
    destination: str,
    json_copy: bool = False,
) -> DataFrame:
    """Fit the encoding of ``features`` and save it: as JSON if ``destination`` ends in ``.json``, else as Parquet."""
    return save_dictionary(
        fit_encoding(resolve_table(spark, source), features), destination, json_copy
    )


def build_dataset(
    spark: SparkSession,
    transactions: TableSource,
    destination: str,
    *,
    labels: TableSource | None = None,
    dictionary: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Build and write a numeric model dataset from transactions. Without ``labels``, every fraud flag is -1.

    Fails if a string feature has no dictionary or has a value missing from its dictionary.
    """
    dataset = build_model_dataset(
        resolve_table(spark, transactions),
        None if labels is None else resolve_table(spark, labels),
        None if dictionary is None else load_dictionary(spark, dictionary),
        features,
    )
    return write_table(dataset, destination)


def train_model(
    spark: SparkSession,
    dataset: TableSource,
    config: str,
    destination: str,
    *,
    rounds: int | None = None,
    depth: int | None = None,
) -> ClassBalance:
    """Train and save a model, using every column except the id and the label as a feature.

    ``rounds`` and ``depth`` override the config values. Returns the class balance statistics used to
    compute sample weights.
    """
    tree_config = model_config(config, rounds, depth)
    training_set = TrainingSet.of(resolve_table(spark, dataset))
    features = [
        column
        for column in training_set.rows.columns
        if column not in ("event_id", "is_fraud_flag")
    ]
    save_model(spark, training_set.fit(tree_config, features), destination)
    return training_set.balance


def score_dataset(
    spark: SparkSession, dataset: TableSource, model: str, destination: str
) -> DataFrame:
    """Score a dataset with a saved model and write ``event_id`` and ``score``, the predicted fraud probability."""
    scored = with_score(resolve_table(spark, dataset), load_model(model))
    return write_table(scored.select("event_id", "score"), destination)


def evaluate(
    spark: SparkSession,
    *,
    predictions: TableSource,
    labels: TableSource,
    transactions: TableSource,
    destination: str,
    capacity: int = defaults.VALIDATE_CAPACITY,
    resamples: int | None = None,
    model_name: str = "model",
) -> DataFrame:
    """Write one JSON summary per model of the fraud loss prevented by monthly reviews, and return the summaries.

    ``labels`` is a table of fraud reports or a labelled model dataset. Predictions without a
    ``model_name`` column are given ``model_name``. The baseline is the exact expected value of a random
    review or, if ``resamples`` is set, the mean of that many random reviews.
    """
    scores, transactions_df, labels_df = (
        resolve_table(spark, source) for source in (predictions, transactions, labels)
    )
    if "model_name" not in scores.columns:
        scores = scores.withColumn("model_name", lit(model_name))
    if "is_fraud_flag" in labels_df.columns:
        evaluation_df = review.scored_transactions(
            scores, attach_dataset_flags(transactions_df, labels_df)
        )
    else:
        evaluation_df = review.build_evaluation_frame(
            scores, transactions_df, labels_df
        )
    if resamples is None:
        ledger = review.build_monthly_ledger(evaluation_df, capacity)
    else:
        ledger = resampled_ledger(evaluation_df, capacity, resamples)
    write_summaries(review.evaluation_summary(ledger, capacity), destination)
    return read_summaries(spark, destination, "model_name")
