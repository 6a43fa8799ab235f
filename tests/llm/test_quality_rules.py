"""Tests for rule-based quality filtering."""

import random
import re
from collections import Counter

import pytest

from fraudsieve.llm.quality_rules import (
    QualityRule,
    drop_low_quality,
    evaluate_quality_rules,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_row_multiset,
    join_passages,
)
from tests.support import collect_as_dict, physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<😀>\t"], [9, 3, 2, 1], k=length))
        for length in range(90)
    ]
    long_text = join_passages(generate_words(1, 100_000), generate_words(1, 5_000))
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, "a " * 8, "a " * 9, long_text])
    )
    expected = Counter(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )
    assert (
        to_row_multiset(
            evaluate_quality_rules(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_each_default_rule_flags_only_its_own_violation(spark):
    texts = {
        "word_count": join_passages(generate_words(0, 19)),
        "repeated_word_share": join_passages(
            generate_words(0, 16), generate_words(1, 68), generate_words(0, 16)
        ),
        "mean_word_length": join_passages(generate_words(0, 30), ["x" * 400]),
        "symbols_per_word": join_passages(generate_words(0, 30), ["$$$$"]),
        "stop_word_share": join_passages(generate_words(0, 60)).replace("the", "tha"),
        "duplicate_line_share": "".join(
            f"{join_passages(generate_words(n, 9))}\nmenu\nmenu\n" for n in range(9)
        ),
        "words_per_line": "\n".join(generate_words(0, 30)),
    }
    failed_rules = collect_as_dict(
        evaluate_quality_rules(documents(spark, enumerate(texts.values()))),
        "doc_id",
        "failed_rules",
    )
    assert failed_rules == {doc_id: [metric] for doc_id, metric in enumerate(texts)}


def test_thresholds_are_inclusive(spark):
    rows = [
        (1, join_passages(generate_words(0, 20))),
        (
            2,
            join_passages(
                generate_words(0, 15), generate_words(1, 70), generate_words(0, 15)
            ),
        ),
    ]
    assert to_row_multiset(
        evaluate_quality_rules(documents(spark, rows)), "n_repeat_words", "kept"
    ) == {(0, True): 1, (30, True): 1}


def test_filter_preserves_duplicate_rows_null_ids_and_all_columns(spark):
    valid_text = join_passages(generate_words(0, 40))
    docs = documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text, None),
            (2, None),
            (3, ""),
        ],
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_row_multiset(filtered_df, "doc_id", "kept") == {
        (1, "my kept"): 2,
        (None, "my kept"): 1,
    }
    assert to_row_multiset(
        evaluate_quality_rules(docs).filter("kept"), "doc_id"
    ) == to_row_multiset(filtered_df, "doc_id")


def test_custom_rules_override_defaults(spark):
    docs = documents(spark, [(1, "Och en"), (2, "the end"), (3, None)])
    swedish_result = evaluate_quality_rules(
        docs, [QualityRule("stop_word_share", minimum=0.5)], stop_words=["och"]
    )
    assert collect_as_dict(swedish_result, "doc_id", "kept") == {
        1: True,
        2: False,
        3: True,
    }
    assert drop_low_quality(docs, rules=[]).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty")


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()


def test_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(spark, tiny_dir):
    plan = physical_plan(
        evaluate_quality_rules(
            spark.read.parquet(f"{tiny_dir}/documents.parquet")
        ).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^", plan)) == 1
    )
