"""Tune the main model's boosting rounds and tree depth to maximize prevented fraud loss."""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudsieve import defaults
from fraudsieve.operators import review
from fraudsieve.operators.datasets import get_string_features, with_features
from fraudsieve.operators.encoding import fit_encoding
from fraudsieve.operators.labels import attach_labels
from fraudsieve.operators.models import (
    MAIN_CONFIG,
    TrainingSet,
    model_config,
    train_trees,
    with_staged_scores,
)
from fraudsieve.operators.splits import (
    TRAIN,
    VALIDATE,
    ValidationSplit,
    number_in_hash_order,
)
from fraudsieve.plans.scoring import Scorer
from fraudsieve.schema import MODEL_FEATURES, MODEL_INPUTS
from fraudsieve.session import map_concurrently
from fraudsieve.sources import files
from fraudsieve.sources.scratch import checkpoint_rows, stored
from fraudsieve.sources.tables import create_local_table, write_table

NUM_FOLDS = 3

_RESULT_SCHEMA = """
    rounds int, max_depth int, fold int, txn_count long, prevented_fraud_loss double,
    baseline_prevented_fraud_loss double, chosen boolean, validation_prevented double
"""


def _evaluate_fold(
    train_df: DataFrame, fold: int, rounds: Sequence[int], depths: Sequence[int]
) -> list[Row]:
    """Compute one fold's prevented loss over the grid. Each depth is fitted once; fewer rounds use its first trees."""
    configs = {depth: model_config(MAIN_CONFIG, max(rounds), depth) for depth in depths}
    training_set = TrainingSet.of(train_df.filter(col("fold") != fold))
    with training_set.prepared(list(configs.values()), MODEL_FEATURES) as fit:

        def evaluate_depth(depth: int) -> list[Row]:
            scored = with_staged_scores(
                train_df.filter(col("fold") == fold),
                fit(configs[depth], MODEL_FEATURES),
                rounds,
            )
            ledger = review.build_monthly_ledger(
                scored,
                defaults.TRAIN_CAPACITY // NUM_FOLDS,
                by=["rounds"],
                probabilities=True,
            )
            group_cols = [
                "rounds",
                lit(depth).alias("max_depth"),
                lit(fold).alias("fold"),
            ]
            return (
                ledger.groupBy(*group_cols)
                .agg(F.sum("txn_count"), *review.prevention_totals())
                .collect()
            )

        return list(
            chain(*map_concurrently(train_df.sparkSession, evaluate_depth, configs))
        )


def select_best_params(trials: Sequence[Row]) -> tuple[int, int]:
    """Return the rounds and depth maximizing total prevented loss in pence. Ties go to fewer rounds, then lower depth."""
    prevented_pence = Counter()
    for trial in trials:
        prevented_pence[trial.rounds, trial.max_depth] += round(
            100 * trial.prevented_fraud_loss
        )
    return max(sorted(prevented_pence), key=prevented_pence.get)


def tune_main_model(
    transactions: DataFrame,
    reports: DataFrame,
    destination: str,
    rounds: Sequence[int] = (10, 50),
    depths: Sequence[int] = (4, 6),
) -> DataFrame:
    """Run a cross-validated grid search over ``rounds`` and ``depths`` on the training split, and refit the best model.

    A training row's fold is its row number in the split's hash order modulo three, and each fold gets a third of
    the training review capacity. The refitted model is saved to ``<destination>/scorer`` with its dictionary
    and ``settings.json``, then reloaded to produce ``<destination>/validation_scores``.

    Returns one row per parameter combination and fold. ``validation_prevented`` is null unless ``chosen`` is true.
    """
    spark, rounds = transactions.sparkSession, sorted(set(rounds))
    if min(rounds, default=0) < 1 or min(depths, default=0) < 1:
        raise ValueError(
            "give at least one number of rounds and one depth, all of them positive"
        )
    folds = number_in_hash_order(transactions, ValidationSplit()).withColumn(
        "fold", col("random_row_order") % NUM_FOLDS
    )
    labelled_df = attach_labels(transactions, reports).join(folds, "event_id")
    dataset = stored(
        labelled_df.select("event_id", *MODEL_INPUTS, "is_fraud_flag", "split", "fold")
    )
    train_df, validate_df = (
        dataset.filter(col("split") == split_name) for split_name in (TRAIN, VALIDATE)
    )
    dictionary = checkpoint_rows(fit_encoding(train_df, get_string_features(train_df)))
    train_df = with_features(train_df, dictionary)

    trials = list(
        chain(
            *map_concurrently(
                spark,
                lambda fold: _evaluate_fold(train_df, fold, rounds, depths),
                range(NUM_FOLDS),
            )
        )
    )
    best_params = select_best_params(trials)

    folder = f"{destination}/scorer"
    settings = {
        "config": MAIN_CONFIG,
        "rounds": best_params[0],
        "depth": best_params[1],
    }
    Scorer(
        dictionary, train_trees(train_df, model_config(MAIN_CONFIG, *best_params))
    ).save(folder)
    files.write_text(spark, f"{folder}/settings.json", json.dumps(settings, indent=2))
    scored = (
        Scorer.load(spark, folder)
        .score(validate_df)
        .select(*review.LEDGER_INPUT_COLUMNS, "score")
    )
    scores = write_table(scored, f"{destination}/validation_scores")
    prevented_loss = review.prevented_fraud(scores, defaults.VALIDATE_CAPACITY)

    results = [
        (
            *trial,
            trial[:2] == best_params,
            prevented_loss if trial[:2] == best_params else None,
        )
        for trial in sorted(trials)
    ]
    return create_local_table(spark, results, _RESULT_SCHEMA)
