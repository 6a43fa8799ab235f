"""Build and parse WARC 1.1 records (ISO 28500), and read and write standard WARC files.

Each record is a binary value in the ``record`` column, from its version line through its two trailing CRLFs. The
record *head* is everything before the payload: the WARC header, plus the HTTP header if the block has one.
"""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnull,
    least,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from fraudsieve.llm.batches import BATCH_BYTES, map_partitions
from fraudsieve.llm.frames import stored
from fraudsieve.llm.words import text_bytes
from fraudsieve.operators.skew import salted_join
from fraudsieve.sources import files

BLANK_LINE = "\r\n\r\n"

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_header(record: Column) -> Column:
    """Extract a record's version line and named fields as a string."""
    return substring_index(record.cast("string"), BLANK_LINE, 1)


def field(header: Column, name: str) -> Column:
    """Extract a header field by case-insensitive name, returning null if it is missing or empty."""
    return nullif(regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit(""))


def head_length(record: Column) -> Column:
    """Return the length of the record head in bytes."""
    is_http = lower(field(warc_header(record), "Content-Type")).startswith(
        "application/http"
    )
    head = when(
        is_http, substring_index(record.cast("string"), BLANK_LINE, 2)
    ).otherwise(warc_header(record))
    return least(
        octet_length(head) + len(BLANK_LINE), octet_length(record) - len(BLANK_LINE)
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def _build_capture_metadata(pages: DataFrame, date: str) -> DataFrame:
    """Return each page's payload ``digest`` and ``size``, and a sortable ``capture`` struct identifying its record."""
    # Percent-encode CR and LF in the URL, which would otherwise terminate the header field.
    uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
        "uri"
    )
    digest = sha2(text_bytes("html"), 256).alias("digest")
    size = octet_length(text_bytes("html")).alias("size")
    record_hash = md5(to_json(struct("page_id", "uri", "digest", lit(date))))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    capture = struct(
        isnull("page_id").alias("no_id"), "page_id", record_id.alias("record_id"), "uri"
    )
    metadata_df = pages.select(col("page_id").cast("long"), uri, digest, size)
    return metadata_df.select("digest", "size", capture.alias("capture"))


def build_record_heads(
    pages: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    """Build each page's record ``head``, payload ``digest`` and ``has_payload`` flag (false for revisit records)."""
    captures = stored(_build_capture_metadata(pages, date))
    dedup_candidates = captures.filter(col("size") >= min_revisit_bytes)
    digest_counts = dedup_candidates.groupBy("digest").agg(
        count("*").alias("count"), F.min("capture").alias("first")
    )
    duplicates = stored(digest_counts.filter(col("count") > 1))

    original = nullif("first", "capture")
    is_response = original.isNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": col("capture.record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("capture.uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(~is_response, _REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "Page-ID": col("capture.page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_response, col("size")).otherwise(0),
    }
    head = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    joined_df = salted_join(captures, duplicates, "digest", "left", counts=duplicates)
    return joined_df.select(
        head.alias("head"), "digest", is_response.alias("has_payload")
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition, with whole-file compression unless ``compression`` is ``"none"``."""
    # The text writer passes bytes through unchanged and restores the two trailing CRLFs via lineSep.
    trimmed_record = substring(
        "record", 1, octet_length("record") - len(BLANK_LINE)
    ).cast("string")
    writer = records.select(trimmed_record).write.options(
        lineSep=BLANK_LINE, compression=compression
    )
    files.publish_output(records.sparkSession, output_dir, writer.text)


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a WARC file, optionally gzipped per file or per record. Raise on malformed input."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while version := stream.readline():
        lines, length = [version], None
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
            name, _, value = lines[-1].partition(b":")
            if name.lower() == b"content-length":
                length = int(value) + len(BLANK_LINE)
        if not version.startswith(b"WARC/") or length is None:
            raise ValueError(
                "a WARC record must start with its version and state its length"
            )
        block = stream.read(length)
        if len(block) != length or not block.endswith(BLANK_LINE.encode()):
            raise ValueError("a WARC record does not end where its length says")
        yield b"".join([*lines, block])


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into a ``record`` column. Each task loads one entire raw file at a time."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            for record in split_records(content):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch({"record": buffer})

    return map_partitions(
        spark.read.format("binaryFile").load(path).select("content"),
        parse_partition,
        "record binary",
    )
