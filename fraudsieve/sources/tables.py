"""Read and write Parquet tables."""

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from fraudsieve import schema
from fraudsieve.sources import files

SCHEMAS = {
    "transactions": schema.TRANSACTIONS,
    "fraud_reports": schema.FRAUD_REPORTS,
    "predictions": schema.PREDICTIONS,
    "transaction_feed": schema.TRANSACTION_FEED,
    "transaction_csv_lines": schema.CSV_LINES,
    "report_csv_lines": schema.CSV_LINES,
    "run_configs": schema.RUN_CONFIGS,
    "entry_modes": schema.ENTRY_MODES,
}
MICRO_BATCH_BYTES = 4 * 2**30
# Each bucket is sorted by a single task, and its rows take about 10x their Parquet size in memory.
BUCKET_BYTES = 8 * 2**20
_UNKNOWN_BYTES = 2**63 - 1

# A Parquet table path or an existing DataFrame.
TableSource = str | DataFrame


def resolve_table(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return ``source`` as a DataFrame, renaming columns that still use an export header name such as ``eventId``."""
    df = spark.read.parquet(source) if isinstance(source, str) else source
    return df.toDF(
        *(schema.HEADER_TO_COLUMN.get(column, column) for column in df.columns)
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives it a known size and avoids Python workers."""
    table_schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(table_schema.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), table_schema)


def explode_literal_rows(rows: Sequence[Sequence], ddl: str) -> Column:
    """Return a generator expression that cross joins each input row with a few literal rows."""
    names = StructType.fromDDL(ddl).fieldNames()
    rows_json = json.dumps([dict(zip(names, row)) for row in rows])
    return inline(from_json(lit(rows_json), f"array<struct<{ddl}>>"))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any existing table, and return the written table."""
    spark = rows.sparkSession
    files.publish_output(spark, path, rows.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_tables_by_value(
    rows: DataFrame, partition_col: Column, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Write one table per value of ``partition_col`` in a single pass, and return the tables keyed by value.

    Existing tables stay in place until the pass completes. All are then archived before the first new
    table is published, so outputs from different runs are never mixed.
    """
    spark = rows.sparkSession
    staging = f"{files.new_staging_folder(spark, next(iter(paths.values())))}/parts"
    rows.withColumn("_part", partition_col).write.partitionBy("_part").parquet(staging)
    for path in paths.values():
        files.archive_output(spark, path)
    for value, path in paths.items():
        if files.exists(spark, f"{staging}/_part={value}"):
            files.move_staged_folder(spark, f"{staging}/_part={value}", path)
            files.write_text(spark, f"{path}/_SUCCESS", "")
        else:
            rows.limit(0).write.parquet(path)
    return {
        value: spark.read.schema(rows.schema).parquet(path)
        for value, path in paths.items()
    }


def write_bucketed_table(
    rows: DataFrame, name: str, path: str, buckets: int, key: str = "event_id"
) -> DataFrame:
    """Write ``rows`` as a new catalog table bucketed by ``key``, and return it.

    Transactions, reports and predictions with the same number of buckets join without a shuffle.
    This is worthwhile once the reports are too large to broadcast.
    """
    spark = rows.sparkSession
    one_file_per_bucket = rows.repartition(buckets, key)
    one_file_per_bucket.write.bucketBy(buckets, key).saveAsTable(
        name, "parquet", path=files.qualify_path(spark, path)
    )
    return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping the table on exit keeps its files."""
    name = f"fraudsieve_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def estimate_bucket_count(*sources: DataFrame) -> int:
    """Estimate one bucket per ``BUCKET_BYTES`` of the underlying tables, and at least one per shuffle partition."""
    spark, total_bytes = sources[0].sparkSession, 0
    for df in sources:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        tables = (leaves.apply(index) for index in range(leaves.size()))
        sizes = (
            table.relation().sizeInBytes()
            for table in tables
            if table.nodeName() == "LogicalRelation"
        )
        total_bytes += sum(size for size in sizes if size < _UNKNOWN_BYTES)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / BUCKET_BYTES),
    )


def write_bucketed_files(rows: DataFrame, path: str, key: str) -> None:
    """Write ``rows`` to a new folder in ``estimate_bucket_count`` buckets by ``key``, leaving no catalog entry."""
    spark = rows.sparkSession
    buckets = estimate_bucket_count(rows)
    with _temporary_table_name(spark) as name:
        schema_json = write_bucketed_table(
            rows, name, path, buckets, key
        ).schema.jsonValue()
    files.write_text(
        spark,
        f"{path}/_buckets",
        json.dumps({"columns": schema_json, "key": key, "buckets": buckets}),
    )


def read_bucketed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_bucketed_files`` as a bucketed table, so joins on its key do not shuffle it."""
    layout = json.loads(files.read_text(spark, f"{path}/_buckets"))
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({StructType.fromJson(layout['columns']).toDDL()}) USING parquet "
            f"CLUSTERED BY (`{layout['key']}`) INTO {layout['buckets']:d} BUCKETS LOCATION {{path}}",
            path=files.qualify_path(spark, path),
        )
        return spark.table(name)


def stream_table(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a streaming file source."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(table_schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class Tables:
    """The input tables, stored as ``<folder>/<name>.parquet`` and read with declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a streaming DataFrame."""
        return stream_table(self.spark, self.path(name), SCHEMAS[name])

    @property
    def transactions(self) -> DataFrame:
        """Transaction history, one row per event."""
        return self.read("transactions")

    @property
    def reports(self) -> DataFrame:
        """Fraud reports, zero or more per event."""
        return self.read("fraud_reports")

    @property
    def predictions(self) -> DataFrame:
        """Scores by model and event, which may include duplicate deliveries."""
        return self.read("predictions")

    @property
    def feed(self) -> DataFrame:
        """Feed messages with new and corrected transactions."""
        return self.read("transaction_feed")
