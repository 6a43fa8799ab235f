"""Tests for substring deduplication."""

import random
from collections import Counter

import numpy as np
import pytest

from fraudsieve.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_row_multiset,
    join_passages,
)
from tests.support import collect_as_dict


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.concatenate(
        [np.random.default_rng(0).integers(2**32, size=50_000), [7] * 70_000, [8, 8]]
    ).astype("u4")
    counts = Counter(keys.tolist())
    exact_counts = np.array([counts[key] for key in keys.tolist()])
    estimates = count_min_estimates(keys)
    assert (estimates >= exact_counts).all()
    assert np.mean(estimates[exact_counts == 1] > 1) < 0.03


@pytest.mark.parametrize(
    "block_bytes", [3_000, 2**23], ids=["many blocks", "few blocks"]
)
def test_removes_only_duplicate_passages(spark, block_bytes):
    common = generate_words("common", 60)
    rare = generate_words("rare", 20)
    long_passage = generate_words("long", 60_000)
    crafted_texts = [
        join_passages(generate_words(0, 5), rare),
        join_passages(rare[:19], generate_words(1, 30)),
        "\n\t".join(rare) + " ",
        join_passages(rare).upper(),
        join_passages(rare[:10]),
        join_passages(rare[10:]),
        "again " * 50,
        join_passages(long_passage, long_passage[-25:]),
    ]
    skewed_texts = [
        join_passages(
            generate_words(n, 25), [] if n % 3 else common, generate_words(-n, 3)
        )
        for n in range(2, 120)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *crafted_texts, *skewed_texts], start=-9))
    docs_df = documents(spark, random.Random(0).sample(rows, len(rows)))
    deduped_df = remove_repeated_passages(docs_df, block_bytes=block_bytes)
    assert collect_as_dict(
        deduped_df, "doc_id", "text"
    ) == brute_force.remove_repeated_spans(dict(rows))


def test_overlapping_windows_are_matched_against_original_text(spark):
    rng = random.Random(1)
    texts = {
        n: join_passages(rng.choices(["a", "b", "ab", "é"], k=rng.randrange(40)))
        for n in rng.sample(range(999), 80)
    }
    deduped_df = remove_repeated_passages(
        documents(spark, texts.items()), width=6, block_bytes=500
    )
    expected_texts = brute_force.remove_repeated_spans(texts, 6)
    word_counts = {n: len(text.split()) for n, text in texts.items()}
    expected = {
        n: (word_counts[n], word_counts[n] - len(text.split()), text)
        for n, text in expected_texts.items()
    }
    assert {row.doc_id: tuple(row[1:]) for row in deduped_df.collect()} == expected


def test_duplicate_rows_keep_text_once_and_null_ids_sort_last(spark):
    first_text = join_passages(generate_words(0, 20))
    second_text = join_passages(generate_words(1, 20))
    rows = [
        (None, second_text),
        (1, first_text),
        (1, first_text),
        (1, first_text),
        (9, second_text),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert to_row_multiset(deduped_df, "doc_id", "n_removed") == {
        (1, 0): 1,
        (1, 20): 2,
        (9, 0): 1,
        (None, 20): 1,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_removes_nothing_when_input_has_no_windows(spark, rows):
    assert collect_as_dict(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    ) == {n: 0 for n, _ in rows}
