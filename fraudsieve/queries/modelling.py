"""Queries for model training, scoring and experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fraudsieve.defaults import VALIDATE_CAPACITY
from fraudsieve.operators import datasets, encoding, labels, models, runs
from fraudsieve.operators.splits import TRAIN, VALIDATE, union_splits
from fraudsieve.plans import experiments, exploration, promotion, stages, tuning
from fraudsieve.plans.scoring import Scorer, score_deliveries
from fraudsieve.queries.preparation import (
    labelled_history,
    store_model_datasets,
    store_model_inputs,
)
from fraudsieve.schema import EXTENDED_FEATURES
from fraudsieve.sources.artifacts import load_model
from fraudsieve.sources.scratch import checkpoint_rows, new_scratch_folder
from fraudsieve.sources.tables import Tables, create_local_table


def train_sanity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ``v0.0`` (two unweighted trees, a deliberately weak control), then score all transactions."""
    return _train_and_score(spark, data_dir, "v0.0").drop("weight")


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ``v0.1`` (unweighted boosted trees), then score all transactions."""
    return _train_and_score(spark, data_dir, "v0.1").drop("weight")


def train_class_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ``v0.2`` (fraud weighted for class imbalance), then score all transactions."""
    return _train_and_score(spark, data_dir, "v0.2")


def train_amount_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save ``v0.3`` (fraud weighted for class imbalance and amount), then score all transactions."""
    return _train_and_score(spark, data_dir, "v0.3")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the main model, then write its fraud probabilities for the validation set."""
    folder = new_scratch_folder(spark, "scoring")
    store_model_datasets(Tables(spark, data_dir), folder)
    stages.train_model(
        spark, f"{folder}/{TRAIN}", models.MAIN_CONFIG, f"{folder}/model"
    )
    return stages.score_dataset(
        spark, f"{folder}/{VALIDATE}", f"{folder}/model", f"{folder}/predictions"
    )


def score_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model on the full history and score the latest version of each event in the feed."""
    folder = new_scratch_folder(spark, "scoring")
    Scorer.fit(labelled_history(spark, data_dir)).save(f"{folder}/scorer")
    return score_deliveries(
        Tables(spark, data_dir).feed, f"{folder}/scorer", f"{folder}/predictions"
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on nine unscaled features and return its coefficients (positive means higher risk)."""
    train = datasets.build_experiment_dataset(labelled_history(spark, data_dir)).filter(
        col("is_test_flag") == 0
    )
    coefficients = models.get_logistic_coefficients(
        models.train_logistic(train, EXTENDED_FEATURES), EXTENDED_FEATURES
    )
    return create_local_table(
        spark, list(coefficients.items()), "term string, coefficient double"
    )


def challenger_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly fraud losses for amount-weighted trees and the logistic baseline on the test set."""
    dataset = datasets.build_experiment_dataset(labelled_history(spark, data_dir))
    scores = experiments.score_challenger_and_baseline(
        dataset, new_scratch_folder(spark, "challenger")
    )
    return experiments.monthly_test_losses(scores, VALIDATE_CAPACITY)


def model_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, train and evaluate each configured run to compare the four model configs by fraud prevented."""
    run_configs = runs.list_runs(Tables(spark, data_dir).read("run_configs"))
    return experiments.compare_configs(
        labelled_history(spark, data_dir),
        run_configs,
        new_scratch_folder(spark, "runs"),
    )


def repeated_split_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain weighted and unweighted nine-feature trees on ten train/test splits and compare monthly losses."""
    return experiments.study_repeated_splits(
        datasets.with_extended_features(labelled_history(spark, data_dir))
    )


def tune_main_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the main model's tree count and depth by cross-validated fraud prevented, then refit and save it."""
    tables = Tables(spark, data_dir)
    return tuning.tune_main_model(
        tables.transactions, tables.reports, new_scratch_folder(spark, "tuning")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, retrain with the feed merged in, and promote the model that prevents more new fraud."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_folder(spark, "promotion")
    Scorer.fit(labelled_history(spark, data_dir)).save(f"{folder}/incumbent")
    sources = tables.transactions, tables.feed, tables.reports
    return promotion.retrain_and_promote(*sources, folder, f"{folder}/incumbent")


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection over the seven features, maximising prevented fraud value at each step."""
    return experiments.select_features_forward(
        *_build_feature_splits(spark, data_dir), VALIDATE_CAPACITY
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training loss and prevented fraud at 2, 5, 10, 20 and 50 boosting rounds to choose the tree count."""
    return experiments.boosting_curve(
        *_build_feature_splits(spark, data_dir), VALIDATE_CAPACITY
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate deployment by scoring the latest month with a model trained only on data available before it."""
    tables = Tables(spark, data_dir)
    return experiments.backtest_latest_month(
        tables.transactions, tables.reports, VALIDATE_CAPACITY
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis, write its results and return the key metrics for each section."""
    tables = Tables(spark, data_dir)
    return exploration.explore(
        tables.transactions, tables.reports, new_scratch_folder(spark, "exploration")
    )


def _train_and_score(spark: SparkSession, data_dir: str, config_name: str) -> DataFrame:
    folder = new_scratch_folder(spark, "training")
    split_dfs = store_model_datasets(Tables(spark, data_dir), folder)
    class_balance = stages.train_model(
        spark, f"{folder}/{TRAIN}", config_name, f"{folder}/model"
    )
    weight = when(
        col("split") == TRAIN,
        class_balance.weight(models.model_config(config_name).weighting),
    )
    scored = models.with_score(union_splits(split_dfs), load_model(f"{folder}/model"))
    return scored.select(
        "event_id", "split", "is_fraud_flag", weight.alias("weight"), "score"
    )


def _build_feature_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    split_dfs = store_model_inputs(tables, new_scratch_folder(spark, "sides"))
    dictionary = checkpoint_rows(
        encoding.fit_encoding(split_dfs[TRAIN], ["pos_entry_mode"])
    )
    train, validation = (
        datasets.with_features(split_dfs[split], dictionary)
        for split in (TRAIN, VALIDATE)
    )
    return labels.attach_labels(train, tables.reports), labels.attach_labels(
        validation, tables.reports
    )
