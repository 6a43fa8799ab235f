"""Persistence for models and evaluation summaries."""

from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fraudsieve.sources import files

_SUMMARY_SCHEMA = """
    monthly_investigative_capacity int,
    average_fraud_count double,
    average_txn_count double,
    month_list array<string>,
    full_txns_amount double,
    full_fraud double,
    fraud_loss double,
    baseline_fraud_loss double,
    prevented_fraud_loss double,
    baseline_prevented_fraud_loss double,
    relative_prevented_loss double
"""


def get_run_folder(folder: str, run_id: str) -> str:
    """Return a run's output path under ``folder``. The run ID is URL-encoded to prevent path traversal."""
    return f"{folder}/run-{quote(run_id, safe='')}"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model. It contains only built-in Spark ML stages, so it can be loaded without this library."""
    files.publish_output(spark, path, model.save)


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Write one JSON object per summary, with missing metrics as explicit nulls."""
    files.publish_output(
        summaries.sparkSession,
        path,
        summaries.write.option("ignoreNullFields", False).json,
    )


def read_summaries(
    spark: SparkSession, paths: str | list[str], key_column: str
) -> DataFrame:
    """Read JSON summaries. ``key_column`` is the string column that identifies each summary."""
    return (
        spark.read.schema(f"{key_column} string, {_SUMMARY_SCHEMA}")
        .option("mode", "FAILFAST")
        .json(paths)
    )
