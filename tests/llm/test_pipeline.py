"""Tests for the corpus pipeline."""

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fraudsieve.llm import queries
from fraudsieve.llm.frames import stored
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_row_multiset,
    join_passages,
)
from tests.support import CLUSTER_LIKE_CONFIG, simulate_executor_loss, settings


def test_each_stage_processes_previous_stage_output(spark):
    exact_dup_text, near_dup_text, unique_text, null_id_text = (
        join_passages(generate_words(seed, 100)) for seed in range(4)
    )
    rows = [
        *(
            (100 + n, text, "a")
            for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50_000])
        ),
        *[
            (1, exact_dup_text.capitalize(), "a"),
            (2, exact_dup_text, "a"),
            (2, exact_dup_text, "a"),
        ],
        *[(3, near_dup_text, "a"), (4, f"{near_dup_text} and more", "a")],
        *[(None, null_id_text, "a"), (5, unique_text, None)],
    ]
    docs, doc_ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = stored(stage(spark, docs, "unused"))
        doc_ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert doc_ids_by_stage["quality_rules"] == Counter([1, 2, 2, 3, 4, None, 5])
    assert doc_ids_by_stage["exact_dedup"] == Counter([2, 3, 4, None, 5])
    assert doc_ids_by_stage["near_dedup"] == Counter([2, 3, None, 5])
    # Source "a" is allocated one third of the 400-word budget and the null source two thirds.
    assert (
        doc_ids_by_stage["source_mix"][5] == 3
        and doc_ids_by_stage["source_mix"].total() == 4
    )
    assert doc_ids_by_stage["byte_pair_encoding"] == doc_ids_by_stage["source_mix"]
    row = docs.filter("doc_id = 5").first()
    assert np.frombuffer(row.ids, "<u4").tolist() == tiktoken_encoding(
        queries.RANKS_FILENAME
    ).encode_ordinary(unique_text)
    assert row.decoded_sha256 == hashlib.sha256(unique_text.encode()).hexdigest()


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and result.isEmpty()
    )


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.source_mix])
def test_results_using_partition_ids_are_stable_after_executor_loss(
    spark, tiny_dir, query
):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        result = query(spark, tiny_dir)
        expected = Counter(map(tuple, result.collect()))
        simulate_executor_loss(spark)
        assert (
            Counter(map(tuple, result.collect()))
            == to_row_multiset(result, "*")
            == expected
        )
