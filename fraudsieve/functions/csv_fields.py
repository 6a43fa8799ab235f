"""Strict parsers for CSV fields.

Spark's CSV reader tolerates malformed quoting, and its casts accept strings such as ``NaN`` or a date
with no time. These parsers return null for such input so that the caller can reject the line.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

# Default timestamp formats (2023-05-09T14:03:27Z and 2023-05-09 14:03:27), mapped to their validation regexes.
_TIMESTAMP_PATTERNS = {
    "yyyy-MM-dd'T'HH:mm:ss'Z'": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ",
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
TIMESTAMP_FORMATS = tuple(_TIMESTAMP_PATTERNS)
_PLAIN_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present. Slices bytes to avoid the cost of counting characters."""
    stripped = left(
        text.cast("binary"), octet_length(text) - len(suffix.encode())
    ).cast("string")
    return when(text.endswith(suffix), stripped).otherwise(text)


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into raw fields, ignoring a trailing carriage return. Return null if the quoting is malformed."""
    record = remove_suffix(line, "\r")
    delimiter_regex = re.escape(delimiter)
    # A field is either double-quoted, with inner quotes doubled, or contains no quote or delimiter.
    field_regex = f'(?:"(?:[^"]++|"")*+"|[^"{delimiter_regex}]*+)'
    raw_fields = regexp_extract_all(
        concat(record, lit(delimiter)), lit(f"({field_regex}){delimiter_regex}"), 1
    )
    return when(~line.contains('"'), split(record, delimiter_regex)).when(
        record.rlike(rf"\A{field_regex}(?:{delimiter_regex}{field_regex})*+\z"),
        raw_fields,
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if the value is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_timestamp_with_format(text: Column, fmt: str) -> Column:
    # Parse as UTC to avoid daylight-saving gaps in the session time zone.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def read_time(text: Column, forms: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse a timestamp without time zone conversion. Return null unless it is valid in one of the given formats."""
    candidates = [
        _parse_timestamp_with_format(text, fmt)
        for fmt in forms
        if fmt not in _TIMESTAMP_PATTERNS
    ]
    if format_regex := "|".join(
        _TIMESTAMP_PATTERNS[fmt] for fmt in forms if fmt in _TIMESTAMP_PATTERNS
    ):
        # Casting is several times faster than parsing with a format, and just as strict after the regex check.
        timestamp = substring(text, 1, 19).try_cast("timestamp_ntz")
        candidates.insert(
            0, when(text.rlike(rf"\A(?!0000)(?:{format_regex})\z"), timestamp)
        )
    return coalesce(*candidates)


def read_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``500`` or ``-12.30`` as a double. Return null for any other input."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
