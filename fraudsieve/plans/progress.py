"""Track stage completion in a run's folder so that the run can be resumed."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from fraudsieve.sources import files

logger = logging.getLogger(__name__)


def register_run(spark: SparkSession, folder: str, settings: dict) -> None:
    """Record a new run's settings, or verify that a resumed run's settings are unchanged."""
    path = f"{folder}/settings.json"
    if not files.exists(spark, path):
        files.write_text(spark, path, json.dumps(settings, indent=2))
    elif json.loads(files.read_text(spark, path)) != json.loads(json.dumps(settings)):
        raise ValueError(
            f"{folder} holds a run with other settings; choose a new run id"
        )


def is_stage_complete(spark: SparkSession, folder: str, stage_name: str) -> bool:
    """Return whether the run in ``folder`` has completed the given stage."""
    return files.exists(spark, f"{folder}/_finished/{stage_name}")


def run_stage_if_incomplete(
    spark: SparkSession, folder: str, stage_name: str, stage: Callable[[], object]
) -> None:
    """Run a stage unless it is already complete. The completion marker is written after all of its outputs."""
    if is_stage_complete(spark, folder, stage_name):
        logger.info("%s: stage %s has already finished", folder, stage_name)
        return
    logger.info("%s: starting stage %s", folder, stage_name)
    stage()
    files.write_text(spark, f"{folder}/_finished/{stage_name}", "")
