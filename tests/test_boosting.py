"""Tests that histogram-based boosting on large inputs reproduces Spark ML's trees from a single binned dataset."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from fraudsieve.operators import boosting, models, review
from fraudsieve.operators.datasets import with_extended_features
from fraudsieve.plans import tuning
from fraudsieve.plans.scoring import Scorer
from fraudsieve.sources.artifacts import load_model, save_model
from fraudsieve.sources.scratch import stored
from tests.support import executed_plans, to_pandas, physical_plan

FEATURES = ["txn_hour", "transaction_amount", "available_cash", "constant"]


@pytest.fixture(scope="module")
def many_rows(spark):
    """Generate synthetic transactions that include refunds, zeros and missing values."""

    def sample_uniform(salt):
        return pmod(xxhash64("id", lit(salt)), 100_000) / 100_000

    amount = F.round(300 * sample_uniform(1) - 20, 2)
    hour = floor(24 * sample_uniform(2))
    cash = floor(40 * sample_uniform(3)) * 500.0
    fraud_prob = (
        0.02
        + 0.2 * sample_uniform(1) ** 3
        + when(hour < 5, 0.1).otherwise(0)
        + when(cash < 1500, 0.1).otherwise(0)
    )
    return spark.range(90_000, numPartitions=3).select(
        col("id").cast("string").alias("event_id"),
        timestamp_seconds(1_680_000_000 + 60 * col("id"))
        .cast("timestamp_ntz")
        .alias("transaction_time"),
        hour.alias("txn_hour"),
        amount.alias("transaction_amount"),
        when(cash == 500, float("nan"))
        .when(cash != 1000, cash)
        .alias("available_cash"),
        lit(0).alias("constant"),
        floor(3 * sample_uniform(4)).cast("string").alias("pos_entry_mode"),
        floor(9 * sample_uniform(5)).cast("string").alias("mcc"),
        (sample_uniform(6) < fraud_prob).cast("int").alias("is_fraud_flag"),
    )


@pytest.fixture
def no_fit_row_by_row(monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("many rows were fitted one by one")
    )


def scores(df, model):
    return (
        to_pandas(models.with_score(df, model).select("event_id", "score"))
        .sort_values("event_id")
        .score.values
    )


def spy_on(monkeypatch, target, name):
    original, calls = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.mark.parametrize(
    ("config", "features"),
    [
        (models.model_config("v0.1", 2, 4), FEATURES),
        (models.model_config("v0.2", 22, 1), FEATURES[:2]),
        (models.model_config("v0.3", 2, 6), FEATURES),
    ],
)
def test_histogram_training_matches_spark_ml(
    spark, many_rows, monkeypatch, tmp_path, config, features
):
    save_model(
        spark, models.train_trees(many_rows, config, features), f"{tmp_path}/model"
    )
    monkeypatch.setattr(models, "_FEW_ROWS", 10**6)
    model = load_model(f"{tmp_path}/model")
    reference_model = models.train_trees(many_rows, config, features)
    np.testing.assert_allclose(
        scores(many_rows, model), scores(many_rows, reference_model), rtol=1e-8
    )
    importances = (
        fitted.stages[-1].featureImportances.toArray()
        for fitted in (model, reference_model)
    )
    np.testing.assert_allclose(*importances, atol=1e-8)


def test_histogram_training_is_independent_of_row_order_and_partitioning(
    many_rows, monkeypatch, no_fit_row_by_row
):
    config = models.model_config("v0.3", 2, 2)
    expected = scores(many_rows, models.train_trees(many_rows, config, FEATURES))
    monkeypatch.setattr(boosting, "_TASK_ROWS", 10_000)
    monkeypatch.setattr(boosting, "_FAN_IN", 4)
    shuffled_df = many_rows.repartition(2, "txn_hour").sortWithinPartitions(
        "transaction_amount"
    )
    np.testing.assert_array_equal(
        scores(many_rows, models.train_trees(shuffled_df, config, FEATURES)), expected
    )


def test_batch_scoring_matches_model_transform(many_rows):
    model = models.train_trees(many_rows, models.model_config("v0.2", 3), FEATURES)
    expected_df = model.transform(many_rows).select(
        "event_id", vector_to_array("_probability")[1].alias("score")
    )
    np.testing.assert_allclose(
        scores(many_rows, model),
        to_pandas(expected_df).sort_values("event_id").score,
        rtol=1e-13,
    )
    assert (
        physical_plan(models.with_score(many_rows, model).where("score > 0.5")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize("capacity", [0, 7, 300])
def test_candidate_filtering_preserves_review_queue(many_rows, capacity):
    score = when(col("txn_hour") > 0, floor(F.abs("transaction_amount")) / 300)
    scored_df = many_rows.select(*review.LEDGER_INPUT_COLUMNS, score.alias("score"))
    candidates_df = review.filter_review_candidates(scored_df, capacity, by=())
    actual, expected = (
        sorted(review.build_review_queue(df, capacity, by=()).collect())
        for df in (candidates_df, scored_df)
    )
    assert (
        actual == expected
        and len(expected) == 3 * capacity
        and candidates_df.count() < 1500
    )


def test_fold_reuses_binned_rows_across_depths(
    many_rows, monkeypatch, no_fit_row_by_row
):
    binning_calls = spy_on(monkeypatch, models.BinnedRows, "of")
    df = with_extended_features(many_rows).withColumn(
        "fold", col("event_id").cast("int") % 3
    )
    trials = tuning._evaluate_fold(df, 0, [1, 2], [1, 2])
    assert len(binning_calls) == 1
    assert sorted(trial[:4] for trial in trials) == [
        (n, depth, 0, 30_000) for n in (1, 2) for depth in (1, 2)
    ]


def test_scorer_does_not_rewrite_materialized_input(
    spark, many_rows, no_fit_row_by_row
):
    df = stored(many_rows).where("txn_hour > 0")
    with executed_plans(spark) as plans:
        scorer = Scorer.fit(df, models.model_config("v0.0"))
    assert not any("InsertInto" in plan for plan in plans)
    assert scorer.dictionary.agg(F.sum("row_count")).first()[0] == df.count()
