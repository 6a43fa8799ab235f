"""A content-addressed archive of WARC records.

The archive is a Parquet table with two partitions, written by one job so that they are committed together.
``payloads`` stores each distinct payload once, keyed by its SHA-256. ``heads`` stores the exact header bytes
that precede each record's payload, and that payload's digest. Joining on the digest reconstructs the records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    endswith,
    explode,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    stack,
    startswith,
    substring,
    when,
)

from fraudsieve.llm.frames import freeing_shuffles
from fraudsieve.llm.warc import (
    BLANK_LINE,
    field,
    head_length,
    build_record_heads,
    warc_header,
)
from fraudsieve.llm.words import text_bytes
from fraudsieve.operators.skew import salted_join
from fraudsieve.sources import files
from fraudsieve.sources.scratch import FAST_COMPRESSION

REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_SCHEMA = "digest string, bytes binary, has_payload boolean, count long, part string"


def _part(spark: SparkSession, archive_dir: str, partition: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA).parquet(archive_dir).filter(col("part") == partition)
    )


def _build_archive_entries(records: DataFrame) -> DataFrame:
    """Split each record into a header row and a payload row. Revisits with no payload get only a header row."""
    record = col("record")
    is_well_formed = startswith(record, lit(b"WARC/")) & endswith(
        record, lit(BLANK_LINE.encode())
    )
    payload_offset = when(is_well_formed, head_length(record)).otherwise(
        raise_error("a value is not a whole WARC record")
    )
    split_records = (
        records.filter(record.isNotNull())
        .select("record", payload_offset.alias("cut"))
        .select(
            substring(record, 1, col("cut")).alias("head"),
            substring(
                record,
                col("cut") + 1,
                octet_length(record) - col("cut") - len(BLANK_LINE),
            ).alias("payload"),
        )
    )
    header = warc_header(col("head"))
    is_empty_revisit = (octet_length("payload") == 0) & field(
        header, "WARC-Type"
    ).eqNullSafe("revisit")
    referenced_digest = regexp_extract(
        lower(field(header, "WARC-Payload-Digest")), "^sha256:([0-9a-f]{64})$", 1
    )
    with_digest = split_records.withColumns(
        {
            "digest": when(is_empty_revisit, referenced_digest).otherwise(
                sha2("payload", 256)
            ),
            "has_payload": ~is_empty_revisit,
        }
    )
    unpivoted = stack(
        lit(2), lit("heads"), col("head"), lit("payloads"), col("payload")
    ).alias("part", "bytes")
    return with_digest.select("digest", "has_payload", unpivoted).filter(
        col("has_payload") | (col("part") == "heads")
    )


def _write(entries: DataFrame, archive_dir: str) -> None:
    """Deduplicate entries by content, with map-side aggregation, and write them. Fail on a payload digest collision."""
    spark = entries.sparkSession

    def write_and_validate(output_path: str) -> None:
        deduplicated = entries.groupBy("part", "digest", "bytes", "has_payload").count()
        with freeing_shuffles(spark):
            deduplicated.write.options(**FAST_COMPRESSION).partitionBy("part").parquet(
                output_path
            )
        if (
            not _part(spark, output_path, "payloads")
            .groupBy("digest")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(
                f"two different payloads in {output_path} have the same digest"
            )

    files.publish_output(spark, archive_dir, write_and_validate)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Archive every ``record``, overwriting any existing archive. A payload digest collision fails the job.

    Nulls are skipped; any other value that is not a complete record raises an error. Duplicate records are
    stored with a count, empty input produces an empty archive, and other columns are ignored.
    """
    _write(_build_archive_entries(records), archive_dir)


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    date: str = UNKNOWN_DATE,
    revisit_bytes: int = REVISIT_BYTES,
) -> None:
    """Archive one record per page, with capture time ``date`` and the UTF-8 encoded ``html`` as its payload.

    Among pages sharing a payload of at least ``revisit_bytes``, the smallest ``page_id`` gets a response
    record, and the rest get revisit records that reference it and omit the payload. The ids are stored in
    the ``Page-ID`` and ``Refers-To-Page-ID`` fields. Revisits are identified by digest, then verified when
    all payloads are deduplicated by content, which is the only time payloads are shuffled.

    Null html becomes an empty payload, and long html is never truncated. A null url or id omits its field, and
    null ids sort last. Ties on id are broken by record id, which is a hash of the row, so duplicate rows
    produce identical records. Empty input produces an empty archive, and other columns are ignored.
    """
    headers = build_record_heads(pages, date, revisit_bytes)
    payload = text_bytes("html")
    payloads = pages.select(payload, sha2(payload, 256), lit(True), lit("payloads"))
    _write(
        headers.select("*", lit("heads"))
        .union(payloads)
        .toDF("bytes", "digest", "has_payload", "part"),
        archive_dir,
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconstruct every archived ``record`` byte for byte, including duplicates, with its full ``payload``.

    A revisit resolves to the payload it references, or null if that is not in the archive. Payloads are verified
    against their digests on read; a corrupt payload or a missing required payload raises an error.
    """
    digest_matches = sha2("bytes", 256) == col("digest")
    verified_payload = when(digest_matches, col("bytes")).otherwise(
        raise_error("a payload does not match its digest")
    )
    payloads = _part(spark, archive_dir, "payloads").select(
        "digest", verified_payload.alias("payload")
    )
    joined = salted_join(
        _part(spark, archive_dir, "heads").drop("part"), payloads, "digest", "left"
    )

    required_payload = coalesce("payload", raise_error("a record's payload is missing"))
    body = when(col("has_payload"), required_payload).otherwise(lit(b""))
    record = concat("bytes", body, lit(BLANK_LINE.encode()))
    repeat_by_count = explode(array_repeat(lit(0), col("count").cast("int")))
    return joined.select("*", repeat_by_count).select(record.alias("record"), "payload")
