"""Batch and streaming scoring of raw transactions, using an encoding dictionary and the model trained with it."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fraudsieve.operators.datasets import get_string_features, with_features
from fraudsieve.operators.encoding import fit_encoding
from fraudsieve.operators.models import (
    MAIN_CONFIG,
    MODEL_CONFIGS,
    TreeConfig,
    train_trees,
    with_score,
)
from fraudsieve.operators.versions import get_latest_versions
from fraudsieve.schema import MODEL_INPUTS
from fraudsieve.sources import files
from fraudsieve.sources.artifacts import load_model, save_model
from fraudsieve.sources.dictionaries import load_dictionary, save_dictionary
from fraudsieve.sources.scratch import checkpoint_rows, materialize_if_needed
from fraudsieve.sources.tables import write_table

SCORED, UNSEEN_MODE = "scored", "unseen_mode"


@dataclass(frozen=True)
class Scorer:
    """An encoding dictionary and a model, saved together because the model depends on that encoding."""

    dictionary: DataFrame
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        tree_config: TreeConfig = MODEL_CONFIGS[MAIN_CONFIG],
    ) -> Self:
        """Fit the dictionary and model on labelled transactions, materializing the input first if needed."""
        train_df = materialize_if_needed(
            labelled_df.select("event_id", *MODEL_INPUTS, "is_fraud_flag")
        )
        dictionary = checkpoint_rows(
            fit_encoding(train_df, get_string_features(train_df))
        )
        return cls(
            dictionary, train_trees(with_features(train_df, dictionary), tree_config)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a scorer written by ``save``."""
        return cls(
            load_dictionary(spark, f"{folder}/dictionary"),
            load_model(f"{folder}/model"),
        )

    def save(self, folder: str) -> None:
        """Save ``dictionary`` and ``model`` to one folder, plus ``dictionary.json`` unless it is too large."""
        spark = self.dictionary.sparkSession

        def write_artifacts(target: str) -> None:
            save_dictionary(self.dictionary, f"{target}/dictionary", json_copy=True)
            save_model(spark, self.model, f"{target}/model")

        files.publish_output(spark, folder, write_artifacts)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``status`` and ``score`` columns, leaving the other columns unchanged.

        Rows whose entry mode is missing from the dictionary get the status ``unseen_mode`` and a null
        score instead of failing the job.
        """
        input_df = transactions.withColumn("_raw_mode", col("pos_entry_mode"))
        scored = with_score(
            with_features(input_df, self.dictionary, allow_unseen=True), self.model
        )
        is_known_mode = col("pos_entry_mode").isNotNull()
        return scored.withColumns(
            {
                "status": when(is_known_mode, SCORED).otherwise(UNSEEN_MODE),
                "score": when(is_known_mode, col("score")),
                "pos_entry_mode": col("_raw_mode"),
            }
        ).select(*transactions.columns, "status", "score")


def score_deliveries(
    feed: DataFrame, scorer_folder: str, destination: str
) -> DataFrame:
    """Score the latest version of each event in the feed with a saved dictionary and model.

    The output is partitioned by ``status``, so rows with an unseen entry mode get their own partition.
    """
    scored = Scorer.load(feed.sparkSession, scorer_folder).score(
        get_latest_versions(feed)
    )
    return write_table(
        scored.select("event_id", "message_id", "status", "score"),
        destination,
        ["status"],
    )
