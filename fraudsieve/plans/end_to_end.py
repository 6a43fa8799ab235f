"""End-to-end pipeline from raw CSV exports to prevented fraud loss, resumable after any stage."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve import defaults
from fraudsieve.operators.models import MAIN_CONFIG, model_config
from fraudsieve.operators.splits import ValidationSplit
from fraudsieve.plans import stages
from fraudsieve.plans.ingest import ingest_and_split
from fraudsieve.plans.progress import register_run, run_stage_if_incomplete
from fraudsieve.sources.artifacts import read_summaries, get_run_folder
from fraudsieve.sources.csv_exports import CsvDialect


@dataclass(frozen=True)
class RunSettings:
    """All settings that determine a run's result. The run id names the output folder and salts the split.

    ``rounds`` and ``depth`` override the config's number of trees and maximum tree depth.
    """

    transaction_exports: str
    report_exports: str
    run_id: str
    config: str = MAIN_CONFIG
    validate_fraction: float = defaults.VALIDATE_FRACTION
    capacity: int = defaults.VALIDATE_CAPACITY
    resamples: int | None = None
    rounds: int | None = None
    depth: int | None = None
    dialect: CsvDialect = CsvDialect()

    def __post_init__(self) -> None:
        model_config(self.config, self.rounds, self.depth)
        ValidationSplit(self.run_id, self.validate_fraction)
        if self.capacity < 0:
            raise ValueError(
                f"the monthly capacity cannot be negative: {self.capacity}"
            )


def run_end_to_end(
    spark: SparkSession, settings: RunSettings, destination: str
) -> DataFrame:
    """Run every stage, with outputs under ``<destination>/run-<run id>``, and return the summary.

    The run stops at the first failed stage. Rerunning with the same run id skips completed stages
    and resumes from their outputs.
    """
    folder = get_run_folder(destination, settings.run_id)
    register_run(spark, folder, asdict(settings))
    for name, stage in _build_stages(spark, settings, folder).items():
        run_stage_if_incomplete(spark, folder, name, stage)
    summary = read_summaries(spark, f"{folder}/summary", "model_name").drop(
        "model_name"
    )
    return summary.select(lit(settings.run_id).alias("run_id"), "*")


def _build_stages(
    spark: SparkSession, settings: RunSettings, folder: str
) -> dict[str, Callable[[], object]]:
    labels_path = f"{folder}/labels"
    dictionary_path = f"{folder}/dictionary"
    train_path = f"{folder}/train_transactions"
    validate_path = f"{folder}/validate_transactions"
    train_dataset_path = f"{folder}/train_dataset"
    validate_dataset_path = f"{folder}/validate_dataset"
    model_path = f"{folder}/model"
    predictions_path = f"{folder}/predictions"
    return {
        "ingest": lambda: ingest_and_split(
            spark,
            transaction_exports=settings.transaction_exports,
            report_exports=settings.report_exports,
            train=train_path,
            validate=validate_path,
            labels=labels_path,
            quarantine=f"{folder}/quarantine",
            salt=settings.run_id,
            validate_fraction=settings.validate_fraction,
            dialect=settings.dialect,
        ),
        "dictionary": lambda: stages.fit_dictionary(
            spark, train_path, ["pos_entry_mode"], dictionary_path, json_copy=True
        ),
        "train_dataset": lambda: stages.build_dataset(
            spark,
            train_path,
            train_dataset_path,
            labels=labels_path,
            dictionary=dictionary_path,
        ),
        "validate_dataset": lambda: stages.build_dataset(
            spark,
            validate_path,
            validate_dataset_path,
            labels=labels_path,
            dictionary=dictionary_path,
        ),
        "model": lambda: stages.train_model(
            spark,
            train_dataset_path,
            settings.config,
            model_path,
            rounds=settings.rounds,
            depth=settings.depth,
        ),
        "predictions": lambda: stages.score_dataset(
            spark, validate_dataset_path, model_path, predictions_path
        ),
        "summary": lambda: stages.evaluate(
            spark,
            predictions=predictions_path,
            labels=labels_path,
            transactions=validate_path,
            destination=f"{folder}/summary",
            capacity=settings.capacity,
            resamples=settings.resamples,
            model_name=settings.config,
        ),
    }
