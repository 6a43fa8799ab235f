"""Parse raw CSV exports into typed columns using each file's own header.

Spark's CSV source binds columns by position and silently skips blank lines and repeated headers.
Exports differ in column order and every malformed line must be reported, so they are read as text.

*Parsed lines* contain the typed columns and ``reason``, which holds the rejection reason for an
invalid line and is null for a valid one.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fraudsieve.functions.csv_fields import (
    TIMESTAMP_FORMATS,
    field_text,
    read_decimal,
    read_time,
    split_fields,
)
from fraudsieve.operators.skew import salted_join
from fraudsieve.schema import ExportField
from fraudsieve.sources.scratch import checkpoint_rows, stored

_REJECTED_COLUMNS = ("file_name", "line_no", "reason", "line_text")
_BLOCK_KEYS = ["file_name", "block"]


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. ``time_forms`` are Spark datetime patterns for timestamps without a time zone."""

    delimiter: str = ","
    time_forms: Sequence[str] = TIMESTAMP_FORMATS

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n' or not self.time_forms:
            raise ValueError(
                "give at least one time form, and as delimiter one character that is no quote or line end"
            )


@dataclass(frozen=True)
class ParsedExport:
    """Materialized parse results. The raw text of valid lines is not stored.

    ``extras`` maps each column beyond the requested fields to its header name.
    """

    raw: DataFrame
    parsed: DataFrame
    extras: Mapping[str, str]

    def valid(self) -> DataFrame:
        """Return the valid parsed lines."""
        return self.parsed.filter(isnull("reason"))

    def rejected(self, rejected_events: DataFrame | None = None) -> DataFrame:
        """Return the original text of invalid lines with their file name, line number and rejection reason.

        ``rejected_events`` is a materialized table of events whose valid lines are also rejected: one row per
        ``event_id``, with a ``reason`` and the ``count`` of those lines. Their text is re-read from the files.
        """
        if rejected_events is None:
            line_counts = self.parsed.withColumn("lines", lit(1))
            rejected_lines = line_counts.filter(isnotnull("reason"))
        else:
            line_counts = stored(
                _aggregate_line_counts(
                    _apply_event_rejections(self.parsed, rejected_events)
                )
            )
            rejected_lines = self._with_text(
                line_counts.filter(isnotnull("reason")).drop("lines")
            )

        # A line's number is its position within its file block plus the line count of all preceding blocks.
        blocks = line_counts.groupBy(_BLOCK_KEYS).agg(
            F.sum("lines").alias("lines"), F.max("place").alias("last_place")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        offsets = blocks.select(
            *_BLOCK_KEYS, (last_line_no - col("last_place")).alias("shift")
        )
        numbered = rejected_lines.join(offsets, _BLOCK_KEYS).withColumn(
            "line_no", col("place") + col("shift")
        )
        return numbered.filter(col("line_no") > 1).select(*_REJECTED_COLUMNS)

    def _with_text(self, lines: DataFrame) -> DataFrame:
        """Fill in null ``line_text`` values from the source files."""
        join_keys = ["file_name", "line_hash"]
        # Materialize these rows so Spark knows their size and can broadcast them if they are small.
        missing_text = stored(lines.filter(isnull("line_text")).drop("line_text"))
        raw_text = (
            self.raw.join(missing_text, join_keys, "semi")
            .select(*join_keys, "line_text")
            .distinct()
        )
        return lines.filter(isnotnull("line_text")).unionByName(
            missing_text.join(raw_text, join_keys)
        )


def read_export(
    spark: SparkSession,
    path: str,
    fields: Sequence[ExportField],
    dialect: CsvDialect = CsvDialect(),
    keep_extras: bool = False,
) -> ParsedExport:
    """Parse the CSV files at or under ``path``. The job fails if a header is missing a field.

    Files of any size are read in parallel blocks, and lines are joined to their header without a shuffle.
    With ``keep_extras``, additional columns found in any header are included as text columns.
    """
    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        xxhash64("value").alias("line_hash"),
        col("value").alias("line_text"),
    )
    # Group by the file name's hash first so the aggregate sorts numbers rather than long, similar paths.
    first_blocks = raw.filter(col("block") == 0).groupBy(
        xxhash64("file_name"), "file_name"
    )
    first_lines = first_blocks.agg(min_by("line_text", "place").alias("line_text"))
    headers = checkpoint_rows(_parse_headers(first_lines, dialect))
    extras = _find_extra_fields(headers, fields) if keep_extras else []

    # Safe to broadcast: one small row per file takes less memory than Spark's own file listing.
    layouts = broadcast(_resolve_file_layouts(headers, fields, extras))
    parsed = _parse_lines(raw.join(layouts, "file_name"), [*fields, *extras], dialect)
    pruned = parsed.withColumn("line_text", when(isnotnull("reason"), col("line_text")))
    return ParsedExport(
        raw, stored(pruned), {extra.column: extra.header for extra in extras}
    )


def find_invalid_landed_lines(
    lines: DataFrame, fields: Sequence[ExportField], dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return the invalid lines in a landing table of ``file_name``, ``line_no`` and ``line_text``."""
    layouts = stored(
        _resolve_file_layouts(
            _parse_headers(lines.filter(col("line_no") == 1), dialect), fields
        )
    )
    records = lines.filter(col("line_no") > 1).select(
        "file_name", "line_no", "line_text"
    )
    parsed = _parse_lines(salted_join(records, layouts, "file_name"), fields, dialect)
    return parsed.filter(isnotnull("reason")).select(*_REJECTED_COLUMNS)


def _apply_event_rejections(parsed: DataFrame, rejected_events: DataFrame) -> DataFrame:
    """Return each line's position and ``reason``. Valid lines of a rejected event inherit that event's reason."""
    # Invalid lines keep their own reason regardless of the join. Many may lack an ID, so key by position to avoid skew.
    join_key = when(isnull("reason"), col("event_id")).otherwise(
        col("place").cast("string")
    )
    lines = parsed.select(
        join_key.alias("event_id"),
        *_BLOCK_KEYS,
        "place",
        "line_hash",
        "line_text",
        "reason",
    )
    event_reasons = rejected_events.select("event_id", col("reason").alias("ruling"))
    joined = salted_join(
        lines, event_reasons, "event_id", "left", counts=rejected_events
    )
    return joined.withColumn("reason", coalesce("reason", "ruling")).drop(
        "event_id", "ruling"
    )


def _aggregate_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row per rejected line, plus one per block with the count and last position of its valid lines."""
    rejected_position = when(isnotnull("reason"), col("place")).alias("own_place")
    return (
        lines.groupBy(*_BLOCK_KEYS, rejected_position, "reason", "line_text")
        .agg(
            count("*").alias("lines"),
            F.max("place").alias("place"),
            F.max("line_hash").alias("line_hash"),
        )
        .drop("own_place")
    )


def _parse_headers(first_lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    without_byte_order_mark = regexp_replace("line_text", "^\ufeff", "")
    names = transform(
        split_fields(without_byte_order_mark, dialect.delimiter), field_text
    )
    return first_lines.select("file_name", names.alias("names"))


def _find_extra_fields(
    headers: DataFrame, fields: Sequence[ExportField]
) -> list[ExportField]:
    names = headers.select(explode("names").alias("name"))
    extra_headers = (
        names.filter(~col("name").isin([field.header for field in fields]))
        .distinct()
        .collect()
    )
    return [
        ExportField(row.name, f"extra_{index}")
        for index, row in enumerate(sorted(extra_headers))
    ]


def _resolve_file_layouts(
    headers: DataFrame,
    fields: Sequence[ExportField],
    optional: Sequence[ExportField] = (),
) -> DataFrame:
    """Return each file's ``layout``: its field count (``width``) and each requested field's index (``positions``)."""
    names = col("names")
    required = lit([field.header for field in fields])
    missing = coalesce(array_except(required, names), required)
    error_message = concat(
        lit("the header of "), "file_name", lit(" lacks "), array_join(missing, ", ")
    )
    requested = lit([field.header for field in (*fields, *optional)])
    positions = transform(
        requested, lambda name: (array_position(names, name) - 1).cast("int")
    )
    layout = struct(size(names).alias("width"), positions.alias("positions"))
    validated_layout = when(size(missing) == 0, layout).otherwise(
        raise_error(error_message)
    )
    return headers.select("file_name", validated_layout.alias("layout"))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _parse_lines(
    lines: DataFrame, fields: Sequence[ExportField], dialect: CsvDialect
) -> DataFrame:
    """Parse lines using their ``layout`` column. Header lines fail timestamp parsing and are marked invalid."""

    def text_column(field: ExportField) -> str:
        return f"{field.column}_text"

    def has_parse_error(kind: str) -> Column:
        return _any(
            isnotnull(text_column(field)) & isnull(field.column)
            for field in fields
            if field.kind == kind
        )

    parse_timestamp = partial(read_time, forms=dialect.time_forms)
    parsers = {
        "text": lambda value: value,
        "time": parse_timestamp,
        "decimal": read_decimal,
    }
    positions = col("layout.positions")
    texts = {
        text_column(field): field_text(get("fields", positions[index]))
        for index, field in enumerate(fields)
    }
    values = {
        field.column: parsers[field.kind](col(text_column(field))) for field in fields
    }
    reason = (
        when(~array_size("fields").eqNullSafe(col("layout.width")), "field_count")
        .when(
            _any(isnull(text_column(field)) for field in fields if field.required),
            "missing_value",
        )
        .when(has_parse_error("time"), "bad_time")
        .when(has_parse_error("decimal"), "bad_number")
    )
    return (
        lines.withColumn("fields", split_fields(col("line_text"), dialect.delimiter))
        .withColumns(texts)
        .withColumns(values)
        # The generator blocks predicate pushdown. Without it, Spark would inline the whole parse
        # into each condition of a filter on the reason, and split every line dozens of times.
        .select(
            *lines.drop("layout").columns,
            explode(array(reason)).alias("reason"),
            *values,
        )
    )
