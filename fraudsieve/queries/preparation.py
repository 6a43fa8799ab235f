"""Queries that prepare data for modelling: labels, splits, encodings, datasets and weights."""

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.functions.calendar import calendar_parts
from fraudsieve.operators import datasets, encoding, labels, runs, splits, weights
from fraudsieve.operators.splits import TRAIN, VALIDATE, ValidationSplit, union_splits
from fraudsieve.plans import ingest, stages
from fraudsieve.schema import (
    CATEGORICAL_COLUMNS,
    MODEL_FEATURES,
    MODEL_INPUTS,
    TRANSACTION_COLUMNS,
    TRANSACTION_EXPORT,
)
from fraudsieve.session import map_concurrently
from fraudsieve.sources import csv_exports
from fraudsieve.sources.dictionaries import load_dictionary
from fraudsieve.sources.scratch import new_scratch_folder
from fraudsieve.sources.tables import Tables, write_table

_DATASET_COLUMNS = (*MODEL_FEATURES[:-1], "is_fraud_flag", "pos_entry_mode")


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions with ``reported_time`` and ``is_fraud_flag`` added."""
    tables = Tables(spark, data_dir)
    return labels.attach_labels(tables.transactions, tables.reports)


def store_model_inputs(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Write the model inputs for the default train/validation split and return them keyed by split name."""
    transactions = tables.transactions.select("event_id", *MODEL_INPUTS)
    paths = (f"{folder}/{split}_inputs" for split in (TRAIN, VALIDATE))
    return ingest.write_split(transactions, ValidationSplit(), *paths)


def store_model_datasets(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Write the default train/validation datasets to ``<folder>/<split>`` and return them keyed by split name."""
    split_dfs = store_model_inputs(tables, folder)
    dictionary_path = f"{folder}/dictionary.json"
    stages.fit_dictionary(
        tables.spark, split_dfs[TRAIN], ["pos_entry_mode"], dictionary_path
    )

    def build_split_dataset(split: str) -> DataFrame:
        path = f"{folder}/{split}"
        return stages.build_dataset(
            tables.spark,
            split_dfs[split],
            path,
            labels=tables.reports,
            dictionary=dictionary_path,
        )

    return dict(
        zip(split_dfs, map_concurrently(tables.spark, build_split_dataset, split_dfs))
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw transaction export lines that fail to parse, recording the rejection reason."""
    lines = Tables(spark, data_dir).read("transaction_csv_lines")
    rejected = csv_exports.find_invalid_landed_lines(lines, TRANSACTION_EXPORT)
    return write_table(rejected, f"{new_scratch_folder(spark, 'exports')}/quarantine")


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with calendar fields, first report time, fraud flag and fraud value."""
    tables = Tables(spark, data_dir)
    return labels.enrich_transactions(tables.transactions, tables.reports).select(
        *TRANSACTION_COLUMNS,
        *calendar_parts(),
        "year_month",
        "reported_time",
        "is_fraud_flag",
        "fraud_value",
    )


def transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of labelled transactions for inspection."""
    return labels.sample_events(labelled_history(spark, data_dir), 0.05).select(
        "event_id",
        "transaction_time",
        "transaction_amount",
        "available_cash",
        "reported_time",
    )


def hash_split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 70/30 train/validation split and return each event's split and rank in hash order."""
    transactions = Tables(spark, data_dir).transactions
    folder = new_scratch_folder(spark, "split")
    return ingest.write_numbered_split(
        transactions, ValidationSplit(), f"{folder}/{TRAIN}", f"{folder}/{VALIDATE}"
    )


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, fraud count, fraud rate and maximum amount for the full history and each split."""
    return runs.dataset_stats(labelled_history(spark, data_dir), ValidationSplit())


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the train/validation balance of monthly row counts and fraud value for each configured run."""
    tables = Tables(spark, data_dir)
    return runs.split_balance(
        tables.transactions, tables.reports, runs.list_runs(tables.read("run_configs"))
    )


def fit_encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the entry-mode encoding on the training set, save it as JSON and return the reloaded encodings."""
    transactions = Tables(spark, data_dir).transactions
    train = transactions.filter(~splits.is_held_out(transactions, ValidationSplit()))
    path = f"{new_scratch_folder(spark, 'encoding')}/dictionary.json"
    dictionary = stages.fit_dictionary(spark, train, ["pos_entry_mode"], path)
    return dictionary.drop("encoded").join(
        load_dictionary(spark, path).drop("row_count"), ["feature", "category"]
    )


def fit_all_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encodings for all six categorical columns and save the dictionary as Parquet."""
    path = f"{new_scratch_folder(spark, 'encoding')}/dictionary"
    return stages.fit_dictionary(
        spark, Tables(spark, data_dir).transactions, CATEGORICAL_COLUMNS, path
    )


def apply_all_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all six categorical columns for every transaction."""
    categories = Tables(spark, data_dir).transactions.select(
        "event_id", *CATEGORICAL_COLUMNS
    )
    dictionary = fit_all_encodings(spark, data_dir)
    return encoding.apply_encoding(
        categories, dictionary, CATEGORICAL_COLUMNS, fitted_on_rows=True
    )


def encoding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are absent from the history and would fail a dataset build."""
    tables = Tables(spark, data_dir)
    known_categories = encoding.count_categories(
        tables.transactions, CATEGORICAL_COLUMNS
    )
    return encoding.find_unseen_categories(
        tables.feed, known_categories, CATEGORICAL_COLUMNS
    )


def build_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation datasets, both encoded with the dictionary fitted on the training set."""
    split_dfs = store_model_datasets(
        Tables(spark, data_dir), new_scratch_folder(spark, "datasets")
    )
    return union_splits(split_dfs).select("event_id", "split", *_DATASET_COLUMNS)


def build_unlabelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unlabelled dataset for scoring, with ``is_fraud_flag`` set to -1 (unknown)."""
    transactions = Tables(spark, data_dir).transactions
    folder = new_scratch_folder(spark, "datasets")
    dictionary_path = f"{folder}/dictionary.json"
    stages.fit_dictionary(spark, transactions, ["pos_entry_mode"], dictionary_path)
    dataset = stages.build_dataset(
        spark, transactions, f"{folder}/unlabelled", dictionary=dictionary_path
    )
    return dataset.select("event_id", *_DATASET_COLUMNS)


def extended_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine-feature experiment dataset, with 30% of rows flagged as the test set."""
    return datasets.build_experiment_dataset(labelled_history(spark, data_dir)).drop(
        "transaction_time"
    )


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's class weight and amount weight for training on the full history."""
    return weights.training_weights(labelled_history(spark, data_dir))
