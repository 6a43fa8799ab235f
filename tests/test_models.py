"""Tests for model training, persistence and scoring."""

import shutil
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from fraudsieve.operators import models
from fraudsieve.plans import stages
from fraudsieve.plans.scoring import Scorer
from fraudsieve.queries import modelling, preparation, sql
from fraudsieve.schema import EXTENDED_FEATURES, MODEL_FEATURES
from fraudsieve.sources import dictionaries
from fraudsieve.sources.artifacts import save_model
from fraudsieve.sources.tables import Tables, create_local_table
from tests.awkward_tables import write_tables
from tests.support import (
    ConcurrentQueryResults,
    collect_as_dict,
    to_pandas,
    report,
    roc_auc,
    run_sql,
    read_source_rows,
)


@pytest.fixture(scope="module")
def expected_dataset(data_dir):
    return run_sql(data_dir, sql.load_statements()["build_model_dataset"]).to_pandas()


@pytest.fixture(scope="module")
def dataset(spark, awkward_dir, tmp_path_factory):
    return preparation.store_model_datasets(
        Tables(spark, awkward_dir), str(tmp_path_factory.mktemp("sets"))
    )["train"]


@pytest.fixture(scope="module")
def config():
    return models.TreeConfig(models.Weighting.AMOUNT, rounds=3)


@pytest.fixture(scope="module")
def model(dataset, config):
    return models.train_trees(dataset, config)


def scores(dataset, model):
    return collect_as_dict(models.with_score(dataset, model), "event_id", "score")


@pytest.mark.parametrize(
    ("query", "fraud_weight", "least_auc"),
    [
        ("train_sanity_model", None, 0.0),
        ("train_default_model", None, 0.8),
        ("train_class_weighted_model", lambda amounts, fraud_rate: 1 / fraud_rate, 0.8),
        (
            "train_amount_weighted_model",
            lambda amounts, fraud_rate: abs(amounts / (fraud_rate * amounts.max())),
            0.8,
        ),
    ],
    ids=models.MODEL_CONFIGS,
)
def test_each_config_applies_weights_and_scores_every_row(
    modelled, expected_dataset, query, fraud_weight, least_auc
):
    scored_df = modelled(query).merge(
        expected_dataset, on=["event_id", "split", "is_fraud_flag"]
    )
    train_df = scored_df[scored_df.split == "train"]
    validate_df = scored_df[scored_df.split == "validate"]
    assert len(scored_df) == len(expected_dataset)
    assert scored_df.score.between(0, 1).all()
    assert train_df.groupby("is_fraud_flag").score.mean().is_monotonic_increasing
    assert roc_auc(validate_df) >= least_auc
    if fraud_weight:
        weights = fraud_weight(
            train_df.transaction_amount, train_df.is_fraud_flag.mean()
        )
        np.testing.assert_allclose(
            train_df.weight, np.where(train_df.is_fraud_flag == 1, weights, 1)
        )
        assert validate_df.weight.isna().all()


def test_stored_validation_rows_are_scored(modelled, expected_dataset):
    validate_df = expected_dataset[expected_dataset.split == "validate"]
    result = modelled("score_transactions")
    assert sorted(result.event_id) == sorted(validate_df.event_id)
    assert roc_auc(result.merge(validate_df)) >= 0.8


def test_new_transactions_are_scored_or_flagged_as_unseen_mode(modelled, data_dir):
    messages = read_source_rows(data_dir, "current_messages")
    reports = read_source_rows(data_dir, "fraud_reports").dropna()
    df = modelled("score_new_transactions").merge(messages)
    is_known_mode = df.pos_entry_mode.fillna("NULL").isin(
        read_source_rows(data_dir, "transactions").pos_entry_mode.fillna("NULL")
    )
    assert len(df) == len(messages) and not is_known_mode.all()
    assert (
        df.status.tolist() == np.where(is_known_mode, "scored", "unseen_mode").tolist()
    )
    assert df.score.notna().tolist() == is_known_mode.tolist()
    assert (
        roc_auc(
            df.assign(is_fraud_flag=df.event_id.isin(reports.event_id))[is_known_mode]
        )
        >= 0.7
    )


def test_logistic_baseline_matches_newtons_method_optimum(spark, any_dir):
    coefficients = collect_as_dict(
        modelling.train_logistic_baseline(spark, any_dir), "term", "coefficient"
    )
    train_df = (
        run_sql(any_dir, sql.load_statements()["extended_feature_dataset"])
        .to_pandas()
        .query("is_test_flag == 0")
    )
    terms = [*EXTENDED_FEATURES, "intercept"]
    x = train_df.assign(intercept=1)[terms].fillna(0).to_numpy(float)
    y = train_df.is_fraud_flag.to_numpy()
    penalty = np.diag([1.0] * 9 + [0.0])

    def objective(w):
        return (np.logaddexp(0, x @ w) - y * (x @ w)).sum() + w @ penalty @ w / 2

    optimum = np.zeros(10)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ optimum))
        optimum -= 0.5 * np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ optimum
        )
    assert objective(np.array([coefficients[term] for term in terms])) == pytest.approx(
        objective(optimum), rel=1e-5
    )


def test_trees_learn_fraud_in_narrow_amount_range(spark):
    amount = col("id") / 100
    df = spark.range(20_000).select(
        col("id").cast("string").alias("event_id"),
        amount.alias("transaction_amount"),
        amount.between(97, 99.99).cast("int").alias("is_fraud_flag"),
    )
    model = models.train_trees(
        df, models.model_config("v0.1", 3), ["transaction_amount"]
    )
    scored_df = to_pandas(models.with_score(df, model))
    top_scored_df = scored_df[scored_df.score == scored_df.score.max()]
    assert top_scored_df.is_fraud_flag.all() and len(top_scored_df) >= 150


def test_sanity_model_has_two_trees(dataset):
    assert (
        models.train_trees(dataset, models.model_config("v0.0")).stages[-1].getNumTrees
        == 2
    )


def test_validation_labels_never_affect_scores(
    spark, modelled, expected_dataset, data_dir, tmp_path
):
    reports = read_source_rows(data_dir, "fraud_reports")
    validate_df = expected_dataset.query("split == 'validate'")
    non_validation_reports = (
        reports[~reports.event_id.isin(validate_df.event_id)]
        .dropna()
        .to_dict("records")
    )
    write_tables(
        tmp_path,
        fraud_reports=[
            *non_validation_reports,
            *map(report, validate_df.query("is_fraud_flag == 0").event_id),
        ],
    )
    shutil.copyfile(
        f"{data_dir}/transactions.parquet", tmp_path / "transactions.parquet"
    )

    queries = [
        modelling.train_sanity_model,
        modelling.train_default_model,
        modelling.train_class_weighted_model,
        modelling.train_amount_weighted_model,
    ]
    flipped_label_results = ConcurrentQueryResults(spark, str(tmp_path), queries)
    for query in queries:
        df = (
            flipped_label_results[query.__name__]
            .to_pandas()
            .merge(modelled(query.__name__), on=["event_id", "split"])
        )
        assert df.score_x.equals(df.score_y)
        assert (df.is_fraud_flag_x != df.is_fraud_flag_y).tolist() == (
            df.split == "validate"
        ).tolist()


def test_log_loss_is_not_clipped_for_confident_misclassifications(spark):
    df = create_local_table(
        spark,
        [(1, -900.0), (0, 50.0), (1, 0.0), (0, -900.0)],
        "is_fraud_flag int, log_odds double",
    )
    assert [
        loss for (loss,) in df.select(models.log_loss()).collect()
    ] == pytest.approx([900, 50, np.log(2), 0])


def test_scorer_round_trips_when_dictionary_exceeds_json_limit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionaries, "MAX_JSON_ENTRIES", 1)
    labelled = preparation.labelled_history(spark, awkward_dir)
    scorer = Scorer.fit(labelled, models.model_config("v0.0"))
    scorer.save(f"{tmp_path}/scorer")
    assert not (tmp_path / "scorer/dictionary.json").exists()
    loaded = Scorer.load(spark, f"{tmp_path}/scorer")
    assert collect_as_dict(
        loaded.score(labelled), "event_id", "score"
    ) == collect_as_dict(scorer.score(labelled), "event_id", "score")


def test_training_and_scoring_accept_feature_subset(spark, dataset, tmp_path):
    subset_df = dataset.select("event_id", "available_cash", "is_fraud_flag").fillna(
        float("nan"), "available_cash"
    )
    stages.train_model(spark, subset_df, "v0.2", f"{tmp_path}/model", rounds=1, depth=1)
    predictions = stages.score_dataset(
        spark, subset_df, f"{tmp_path}/model", f"{tmp_path}/predictions"
    )
    assert predictions.select("score").distinct().count() == 2


def test_training_is_independent_of_row_order_and_partitioning(dataset, config, model):
    shuffled_df = dataset.repartition(5, "event_id").sortWithinPartitions(
        desc("transaction_amount")
    )
    assert scores(dataset, models.train_trees(shuffled_df, config)) == scores(
        dataset, model
    )


def test_saved_model_scores_are_independent_of_label_and_column_order(
    spark, dataset, model, tmp_path
):
    save_model(spark, model, f"{tmp_path}/model")
    variants = [
        dataset.select("event_id", *MODEL_FEATURES[::-1]),
        dataset.withColumn("is_fraud_flag", lit(-1)),
    ]
    for variant in variants:
        predictions = stages.score_dataset(
            spark, variant, f"{tmp_path}/model", f"{tmp_path}/predictions"
        )
        assert collect_as_dict(predictions, "event_id", "score") == scores(
            dataset, model
        )


def test_saved_model_loads_in_subprocess_without_fraudsieve(
    spark, dataset, model, tmp_path
):
    save_model(spark, model, f"{tmp_path}/model")
    dataset.write.parquet(f"{tmp_path}/dataset")
    script = """
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = PipelineModel.load("model").transform(spark.read.parquet("dataset")).collect()
print(max(row["_probability"][1] for row in rows))
"""
    process = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert float(process.stdout.split()[-1]) == max(scores(dataset, model).values())


def test_staged_scores_match_training_with_fewer_rounds(dataset, config, model):
    two_round_model = models.train_trees(dataset, replace(config, rounds=2))
    staged_df = models.with_staged_scores(dataset, model, [2, 3])
    assert collect_as_dict(
        staged_df.where("rounds = 2"), "event_id", "score"
    ) == scores(dataset, two_round_model)
    assert collect_as_dict(
        staged_df.where("rounds = 3"), "event_id", "score"
    ) == scores(dataset, model)


@pytest.mark.parametrize(
    ("name", "column", "value", "complaint"),
    [
        ("v9", "txn_hour", 0, "unknown model config"),
        ("v0.1", "is_fraud_flag", -1, "no label"),
        ("v0.0", "is_fraud_flag", 0, "no fraud"),
        ("v0.3", "transaction_amount", 0.0, "largest amount"),
    ],
)
def test_invalid_training_input_is_rejected(
    spark, dataset, tmp_path, name, column, value, complaint
):
    with pytest.raises(ValueError, match=complaint):
        stages.train_model(
            spark, dataset.withColumn(column, lit(value)), name, f"{tmp_path}/model"
        )
    assert not (tmp_path / "model").exists()


@pytest.mark.parametrize("flag", [0, 1])
def test_logistic_baseline_requires_both_classes(dataset, flag):
    with pytest.raises(ValueError, match="fraud"):
        models.train_logistic(
            dataset.withColumn("is_fraud_flag", lit(flag)), MODEL_FEATURES
        )
