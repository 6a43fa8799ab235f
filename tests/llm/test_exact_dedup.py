"""Tests for exact deduplication and its minimal perfect hash."""

import numpy as np
import pytest
from pyspark.sql.functions import length, sha2, unhex

from fraudsieve.llm import exact_dedup, frames
from fraudsieve.llm.exact_dedup import DigestIndex, drop_duplicates, find_duplicates
from fraudsieve.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_row_multiset
from tests.support import CLUSTER_LIKE_CONFIG, settings


def groups(result):
    return {row.doc_id: (row.keep_id, row.group_size) for row in result.collect()}


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_is_minimal_and_perfect_for_nearly_identical_digests(count):
    digests = np.zeros((count, 4), np.uint64)
    digests[np.arange(count), np.arange(count) % 4] = np.arange(count)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 64
    assert (perfect_hash.slots(~digests) < count).all()


def test_duplicate_groups_match_brute_force_on_skewed_data(spark, monkeypatch):
    long_text = "Long " * 300_000
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "ÉCOLE",
        long_text,
        long_text.upper(),
        f"{long_text}.",
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *(f"Text {n % 90}" if n % 3 else "hot" for n in range(400)),
                "one",
                "late",
                "LATE",
            ]
        )
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with settings(spark, CLUSTER_LIKE_CONFIG):
        assert groups(
            find_duplicates(documents(spark, texts.items()))
        ) == brute_force.exact_duplicate_groups(texts)


def test_new_docs_are_deduplicated_against_history_then_within_batch(
    spark, tmp_path, monkeypatch
):
    history = documents(spark, [(n, f"old {n // 2}") for n in range(40)])
    DigestIndex.build(history, f"{tmp_path}/index", shard_digests=8)
    monkeypatch.setattr(exact_dedup, "LOOKUP_DIGESTS", 1)
    duplicate_rows = [
        (100, "OLD 3"),
        (101, "old 3"),
        (102, "new"),
        (103, "New"),
        (104, "old 9"),
        (105, "old 9"),
    ]
    unique_rows = [(n, f"stranger {n}") for n in range(200, 220)]

    index = DigestIndex.load(history.filter("doc_id != 19"), f"{tmp_path}/index")
    result = find_duplicates(documents(spark, duplicate_rows + unique_rows), index)
    assert set(to_row_multiset(result, "doc_id", "keep_id", "kept", "in_history")) == {
        (100, 7, False, True),
        (101, 7, False, True),
        (102, 103, False, False),
        (103, 103, True, False),
        # Their canonical document was removed from the history, so one of these rows must be kept.
        (104, 105, False, False),
        (105, 105, True, False),
        *((n, n, True, False) for n, _ in unique_rows),
    }


def test_scans_new_docs_twice_and_indexed_history_once(spark, tmp_path):
    def make_docs_with_read_counter(rows):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            documents(spark, rows)
            .select("doc_id", "text")
            .mapInArrow(count_rows, "doc_id long, text string"),
            rows_read,
        )

    history_rows = [(1, "a"), (2, "b")]
    new_rows = [(3, "A"), (4, "c"), (5, "C")]
    DigestIndex.build(documents(spark, history_rows), f"{tmp_path}/index")
    (history, history_reads), (new_docs, new_doc_reads) = make_docs_with_read_counter(
        history_rows
    ), make_docs_with_read_counter(new_rows)
    result = find_duplicates(new_docs, DigestIndex.load(history, f"{tmp_path}/index"))
    assert groups(result) == {3: (1, 1), 4: (5, 2), 5: (5, 2)}
    assert (history_reads.value, new_doc_reads.value) == (
        len(history_rows),
        2 * len(new_rows),
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    def hash_text_length(docs):
        return docs.select(
            frames.row_key(),
            unhex(sha2(length("text").cast("string"), 256)).alias("digest"),
        )

    monkeypatch.setattr(exact_dedup, "_digests", hash_text_length)
    texts = dict(enumerate(["x", "y", "X", "aa", "bb", "BB", "cc", "AA", "cc"]))
    assert groups(
        find_duplicates(documents(spark, texts.items()))
    ) == brute_force.exact_duplicate_groups(texts)


def test_drop_duplicates_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (3, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = to_row_multiset(
        deduplicated_df.fillna("", "text"), "doc_id", "text", "key"
    )
    assert actual == {
        (doc_id, text, "my key"): 1
        for doc_id, text in [(1, "a"), (2, "B"), (None, "c"), (3, "")]
    }


def test_empty_input_returns_empty_result(spark):
    assert find_duplicates(documents(spark, [])).isEmpty()
