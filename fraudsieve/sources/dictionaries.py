"""Save and load encoding dictionaries as a single JSON object (small only) or a Parquet table (any size)."""

import json

from pyspark.sql import DataFrame, Row, SparkSession

from fraudsieve.schema import HEADER_TO_COLUMN
from fraudsieve.sources import files
from fraudsieve.sources.tables import create_local_table, write_table

# A JSON dictionary is read and written whole on the driver, so its size is capped.
MAX_JSON_ENTRIES = 100_000
MAX_JSON_BYTES = 64 * 2**20

_SCHEMA = "feature string, category string, row_count bigint, encoded double"
_COLUMNS = ("feature", "category", "row_count", "encoded")


def empty_dictionary(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the dictionary schema."""
    return create_local_table(spark, [], _SCHEMA)


def _serialize_if_small(dictionary: DataFrame) -> tuple[list[Row], str] | None:
    """Return a dictionary's rows and JSON text, or ``None`` if it exceeds the JSON size limits."""
    entries = dictionary.take(MAX_JSON_ENTRIES + 1)
    encodings_by_feature: dict[str, dict[str, float]] = {}
    for entry in sorted(entries, key=lambda entry: (entry.feature, entry.encoded)):
        encodings_by_feature.setdefault(entry.feature, {})[
            entry.category
        ] = entry.encoded
    text = json.dumps(encodings_by_feature, indent=2)
    return (
        (entries, text)
        if len(entries) <= MAX_JSON_ENTRIES and len(text) <= MAX_JSON_BYTES
        else None
    )


def save_dictionary(
    dictionary: DataFrame, path: str, json_copy: bool = False
) -> DataFrame:
    """Save a dictionary and return its rows.

    A path ending in ``.json`` is written as ``{feature: {category: encoding}}``, without the counts. Any
    other path is written as a Parquet table, which has no size limit. In that case, ``json_copy`` also
    writes ``<path>.json`` for other tools to read, if the dictionary is small enough.
    """
    dictionary, spark = dictionary.select(*_COLUMNS), dictionary.sparkSession
    if path.endswith(".json"):
        if not (serialized := _serialize_if_small(dictionary)):
            raise _too_large_error(path)
        files.write_text(spark, path, serialized[1])
        return create_local_table(spark, serialized[0], _SCHEMA)

    saved = write_table(dictionary, path)
    if json_copy:
        files.archive_output(spark, f"{path}.json")
        if serialized := _serialize_if_small(saved):
            files.write_text(spark, f"{path}.json", serialized[1])
    return saved


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved dictionary. ``row_count`` is null if it was saved as JSON."""
    if not path.endswith(".json"):
        return spark.read.schema(_SCHEMA).parquet(path)

    if files.size_in_bytes(spark, path) > MAX_JSON_BYTES:
        raise _too_large_error(path)
    entries = [
        (HEADER_TO_COLUMN.get(feature, feature), category, None, float(encoded))
        for feature, encodings in json.loads(files.read_text(spark, path)).items()
        for category, encoded in encodings.items()
    ]
    return create_local_table(spark, entries, _SCHEMA)


def _too_large_error(path: str) -> ValueError:
    return ValueError(
        f"{path}: the dictionary is too large for one JSON object; save it as a Parquet table"
    )
