"""Tests for WARC records, files and the content-addressed archive. All pages and records are synthetic."""

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fraudsieve.llm import archive, queries, warc
from fraudsieve.sources.tables import create_local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, pages, to_row_multiset
from tests.support import CLUSTER_LIKE_CONFIG, settings

COMMON_BODY = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
URL = "https://example.org/"


def record(record_type, block, *fields):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *fields,
            f"CONTENT-LENGTH:  {len(block)}",
        ]
    )
    return header.encode("latin-1") + b"\r\n\r\n" + block + b"\r\n\r\n"


HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http;msgtype=response"
IMAGE_BYTES = b"\x89\xff\x00\r\n\r\n\xfe" * 30
THIRD_PARTY_RECORDS = [
    record("warcinfo", b"software: made up\r\n\r\nmore"),
    record(
        "response",
        b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + IMAGE_BYTES,
        HTTP_CONTENT_TYPE_HEADER,
        "Note: caf\xe9",
    ),
    record("resource", IMAGE_BYTES),
    record("response", b"HTTP/1.1 204 No Content", HTTP_CONTENT_TYPE_HEADER),
    record("response", b"", HTTP_CONTENT_TYPE_HEADER),
    record(
        "revisit",
        b"HTTP/1.1 200 OK\r\n\r\n",
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Payload-Digest: sha1:AAAA",
    ),
    record("revisit", b""),
    record("metadata", b""),
]


def records(spark, values):
    return create_local_table(
        spark, [(value, "mine") for value in values], "record binary, digest string"
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    first_id_by_html = {COMMON_BODY: 10, "x" * 100: 300}
    rows = [
        *((n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *((n, f"{URL}{n}", COMMON_BODY) for n in range(150, 9, -1)),
        *(
            (n, f"{URL}\r\n\r\nWARC-Type: forged", "x" * (99 if n < 300 else 100))
            for n in (200, 201, 300, 301)
        ),
        *[
            (10, f"{URL}10", COMMON_BODY),
            (11, f"{URL}11", COMMON_BODY),
            (None, URL, COMMON_BODY),
            (400, URL, "long " * 600_000),
        ],
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        first_id = first_id_by_html.get(html, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    with settings(spark, CLUSTER_LIKE_CONFIG):
        assert to_row_multiset(
            queries.archived_pages(spark, str(tmp_path)), "*"
        ) == Counter(build_expected_row(*row) for row in rows)


def test_revisit_record_references_response_and_omits_payload(spark, tmp_path):
    duplicates_df = pages(
        spark, [(1, URL, COMMON_BODY), (2, f"{URL}copy", COMMON_BODY)]
    )
    archive.archive_pages(duplicates_df, f"{tmp_path}/pages", "2024-05-06T07:08:09Z")
    archive.archive_records(
        archive.read_archive(spark, f"{tmp_path}/pages"), f"{tmp_path}/records"
    )
    original, rearchived = (
        sorted(archive.read_archive(spark, f"{tmp_path}/{n}").collect())
        for n in ("pages", "records")
    )
    assert (
        original == rearchived
        and [row.payload for row in rearchived] == [COMMON_BODY.encode()] * 2
    )

    response, revisit = (row.record for row in original)
    assert list(warc.split_records(response + revisit)) == [response, revisit]
    assert (
        response.endswith(f"\r\n\r\n{COMMON_BODY}\r\n\r\n".encode())
        and b"<p>" not in revisit
    )
    response_headers, revisit_headers = (
        dict(
            line.split(": ", 1)
            for line in raw_record.decode().partition("\r\n\r\n")[0].split("\r\n")[1:]
        )
        for raw_record in (response, revisit)
    )
    assert (
        revisit_headers["WARC-Refers-To"]
        == response_headers["WARC-Record-ID"]
        != revisit_headers["WARC-Record-ID"]
    )
    assert (
        revisit_headers["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(COMMON_BODY.encode()).hexdigest()}"
    )
    assert (
        response_headers["WARC-Date"],
        revisit_headers["WARC-Refers-To-Target-URI"],
    ) == ("2024-05-06T07:08:09Z", URL)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "crawl/plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:3]))
    archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/crawl"), f"{tmp_path}/archive"
    )
    payloads = to_row_multiset(
        spark.read.parquet(f"{tmp_path}/archive/part=payloads"), "bytes"
    )
    assert payloads == {
        (IMAGE_BYTES,): 1,
        (b"",): 1,
        (b"software: made up\r\n\r\nmore",): 1,
    }

    warc.write_warc_files(
        archive.read_archive(spark, f"{tmp_path}/archive"),
        f"{tmp_path}/export",
        compression,
    )
    assert to_row_multiset(
        warc.read_warc_files(spark, f"{tmp_path}/export"), "*"
    ) == Counter(zip(THIRD_PARTY_RECORDS + THIRD_PARTY_RECORDS[:3]))


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[0][:-1],
        THIRD_PARTY_RECORDS[0][3:],
        b"WARC/1.1\r\n\r\n",
        THIRD_PARTY_RECORDS[2].replace(b"240", b"200"),
    ],
    ids=["cut short", "no version", "no length", "wrong length"],
)
def test_malformed_file_raises(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(warc.split_records(content))


def test_payload_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("weak"))
    with pytest.raises(ValueError, match="same digest"):
        archive.archive_records(
            records(spark, THIRD_PARTY_RECORDS), f"{tmp_path}/archive"
        )


@pytest.mark.parametrize(
    ("change", "complaint"), [("bytes", "does not match"), ("digest", "missing")]
)
def test_corrupt_archive_raises(spark, tmp_path, change, complaint):
    archive.archive_records(
        records(spark, THIRD_PARTY_RECORDS[2:3]), f"{tmp_path}/archive"
    )
    df = spark.read.parquet(f"{tmp_path}/archive")
    is_payload = col("part") == "payloads"
    corrupt_df = df.withColumn(
        "bytes", when(is_payload, lit(b"other")).otherwise(col("bytes"))
    )
    (corrupt_df if change == "bytes" else df.filter(~is_payload)).write.partitionBy(
        "part"
    ).parquet(f"{tmp_path}/damaged")
    with pytest.raises(SparkRuntimeException, match=complaint):
        archive.read_archive(spark, f"{tmp_path}/damaged").collect()


def test_empty_input_and_null_records_produce_empty_archive(spark, tmp_path):
    archive.archive_pages(pages(spark, []), f"{tmp_path}/pages")
    archive.archive_records(records(spark, [None]), f"{tmp_path}/records")
    assert all(
        archive.read_archive(spark, f"{tmp_path}/{name}").isEmpty()
        for name in ("pages", "records")
    )
