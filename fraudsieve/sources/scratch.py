"""Materialize intermediate results in the cluster's shared storage so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fraudsieve.sources import files

BROADCAST_BYTES = 8 * 2**20
FAST_COMPRESSION = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # By default, Parquet buffers 100 rows before its first page size check.
    "parquet.page.size.row.check.min": "1",
}

# With these options, a table's size on disk approximates its size in memory.
_NO_COMPRESSION = {"compression": "none", "parquet.enable.dictionary": "false"}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fraudsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return files.new_temporary_folder(
        spark, _get_scratch_root(spark), f"fraudsieve-{label}"
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` under ``spark.checkpoint.dir`` for reuse."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _write_scratch_table(
    df: DataFrame, options: dict[str, str]
) -> tuple[DataFrame, str]:
    path = f"{new_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint_rows``, this provides size statistics and column pruning."""
    return _write_scratch_table(df, FAST_COMPRESSION)[0]


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` via ``stored``, unless it is a Parquet scan with only deterministic filters or projections."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        df
        if plan.nodeName() == "LogicalRelation"
        and str(plan.relation()).lower() == "parquet"
        else stored(df)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size on disk is at most ``BROADCAST_BYTES``."""
    df, path = _write_scratch_table(df, _NO_COMPRESSION)
    return (
        broadcast(df)
        if files.size_in_bytes(df.sparkSession, path) <= BROADCAST_BYTES
        else df
    )
