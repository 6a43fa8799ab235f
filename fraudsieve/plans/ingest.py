"""Ingest raw CSV exports into typed tables. Each line is either loaded in full or quarantined with a reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudsieve import defaults
from fraudsieve.operators.encoding import unpivot_and_encode, fit_encoding
from fraudsieve.operators.splits import (
    TRAIN,
    VALIDATE,
    ValidationSplit,
    union_splits,
    is_held_out,
    number_in_hash_order,
    split_label,
    create_validation_split,
)
from fraudsieve.operators.versions import deduplicate_events, summarize_conflicts
from fraudsieve.schema import REPORT_EXPORT, TRANSACTION_COLUMNS, TRANSACTION_EXPORT
from fraudsieve.session import run_parallel_jobs
from fraudsieve.sources import files
from fraudsieve.sources.csv_exports import CsvDialect, read_export
from fraudsieve.sources.dictionaries import empty_dictionary, save_dictionary
from fraudsieve.sources.scratch import stored
from fraudsieve.sources.tables import write_tables_by_value, write_table


def ingest_reports(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Write the valid rows of the report exports to the labels table and return it."""
    export = read_export(spark, source, REPORT_EXPORT, dialect)
    write_table(export.rejected(), quarantine)
    return write_table(export.valid().select("event_id", "reported_time"), destination)


def write_split(
    transactions: DataFrame,
    split: ValidationSplit | None,
    train: str,
    validate: str | None = None,
    row_count: int | None = None,
) -> dict[str, DataFrame]:
    """Compute the split cutoff, write the training and validation tables in one pass, and return them by name.

    If ``split`` is None, all rows go to training and any existing validation table is archived to avoid overlap.
    Pass the exact number of transactions as ``row_count`` to avoid counting them.
    """
    if split is None:
        if validate is not None:
            files.archive_output(transactions.sparkSession, validate)
        return {TRAIN: write_table(transactions, train)}
    if validate is None:
        raise ValueError("a split needs a destination for its validation side")
    split_col = split_label(is_held_out(transactions, split, row_count))
    return write_tables_by_value(
        transactions, split_col, {TRAIN: train, VALIDATE: validate}
    )


def write_numbered_split(
    transactions: DataFrame, split: ValidationSplit, train: str, validate: str
) -> DataFrame:
    """Write the training and validation tables, and return each event's split and row number in hash order."""
    numbered = number_in_hash_order(transactions, split)
    cutoff_key = (
        numbered.filter(col("split") == VALIDATE).agg(F.max("key")).first()[0] or ""
    )
    write_tables_by_value(
        transactions,
        split_label(split.key() <= cutoff_key),
        {TRAIN: train, VALIDATE: validate},
    )
    return numbered.drop("key")


def ingest_transactions(
    spark: SparkSession,
    source: str,
    *,
    train: str,
    validate: str | None = None,
    quarantine: str,
    salt: str = defaults.SPLIT_SALT,
    validate_fraction: float = defaults.VALIDATE_FRACTION,
    dialect: CsvDialect = CsvDialect(),
    keep_extras: bool = False,
) -> dict[str, DataFrame]:
    """Ingest transaction exports into training and validation tables, and return them by split name.

    Rows are deduplicated to one per event. Invalid lines go to ``quarantine``, as do all lines of an event
    whose valid rows differ, with the reason ``conflicting_versions``. ``validate_fraction`` must be between
    0 and 1, or -0.5 or less to write only a training table.

    With ``keep_extras``, extra columns from any export are also written, as strings. They are ignored when
    comparing rows; if an event has several values for one, the lexicographically smallest is kept.
    """
    split = create_validation_split(salt, validate_fraction)
    export = read_export(spark, source, TRANSACTION_EXPORT, dialect, keep_extras)
    events = stored(deduplicate_events(export.valid(), list(export.extras)))
    accepted = events.filter(~col("conflicting")).select(
        *TRANSACTION_COLUMNS, *_alias_extra_columns(export.extras)
    )
    conflict_summary = stored(summarize_conflicts(events))
    event_counts = dict(conflict_summary.groupBy("conflicting").sum("events").collect())
    accepted_count = event_counts.get(False, 0)
    conflict_count = event_counts.get(True, 0)

    def write_quarantine() -> None:
        conflicts = conflict_summary.filter("conflicting").withColumn(
            "reason", lit("conflicting_versions")
        )
        write_table(export.rejected(conflicts if conflict_count else None), quarantine)

    return run_parallel_jobs(
        spark,
        lambda: write_split(accepted, split, train, validate, accepted_count),
        write_quarantine,
    )[0]


def ingest_and_split(
    spark: SparkSession,
    *,
    transaction_exports: str,
    report_exports: str,
    train: str,
    validate: str | None = None,
    labels: str,
    quarantine: str,
    salt: str = defaults.SPLIT_SALT,
    validate_fraction: float = defaults.VALIDATE_FRACTION,
    dialect: CsvDialect = CsvDialect(),
    keep_extras: bool = False,
) -> dict[str, DataFrame]:
    """Ingest the transaction and report exports, split the transactions, and return the written splits by name.

    Rejected lines go to ``<quarantine>/transactions`` and ``<quarantine>/reports``. A rerun overwrites
    the outputs.
    """
    create_validation_split(salt, validate_fraction)
    splits, _ = run_parallel_jobs(
        spark,
        lambda: ingest_transactions(
            spark,
            transaction_exports,
            train=train,
            validate=validate,
            quarantine=f"{quarantine}/transactions",
            salt=salt,
            validate_fraction=validate_fraction,
            dialect=dialect,
            keep_extras=keep_extras,
        ),
        lambda: ingest_reports(
            spark, report_exports, labels, f"{quarantine}/reports", dialect
        ),
    )
    return splits


def encode_extra_columns(
    spark: SparkSession,
    source: str,
    *,
    train: str,
    validate: str,
    quarantine: str,
    dictionary: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Ingest transactions with their extra columns, fit an encoding for those on the training split, and save it.

    Returns one row per event and extra column (``feature``), with its ``split``, ``category`` and ``encoded`` value.
    """
    splits = ingest_transactions(
        spark,
        source,
        train=train,
        validate=validate,
        quarantine=quarantine,
        dialect=dialect,
        keep_extras=True,
    )
    headers = {
        field.name: field.metadata["header"]
        for field in splits[TRAIN].schema
        if "header" in field.metadata
    }
    encoding = (
        fit_encoding(splits[TRAIN], list(headers))
        if headers
        else empty_dictionary(spark)
    )
    saved_encoding = save_dictionary(encoding, dictionary)
    encoded_df = unpivot_and_encode(
        union_splits(splits),
        saved_encoding,
        list(headers),
        ["event_id", "split"],
        fitted_on_rows=True,
    )
    return encoded_df.replace(headers, subset="feature").select(
        "event_id", "feature", "split", "category", "encoded"
    )


def _alias_extra_columns(extras: Mapping[str, str]) -> list[Column]:
    """Alias extra columns to their header names, appending underscores to avoid case-insensitive name collisions."""
    used_names = {*TRANSACTION_COLUMNS, "split"}
    columns = []
    for column, header in extras.items():
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(col(column).alias(name, metadata={"header": header}))
    return columns
