"""Check the built-in corpus queries on the supplied tables against brute-force and tokenizer library results."""

import hashlib
import re
import sys
import zlib
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from fraudsieve.llm import queries, sql
from tests.llm import brute_force
from tests.support import ConcurrentQueryResults, assert_same_rows

QUERIES = [
    queries.near_duplicates,
    queries.url_verdicts,
    queries.exact_duplicates,
    queries.source_mix,
    queries.token_file_contents,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.archived_pages,
    queries.byte_pair_round_trip,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return ConcurrentQueryResults(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def texts(data_dir):
    return column_by_id(pq.read_table(f"{data_dir}/documents.parquet"), "text")


@pytest.fixture(scope="module")
def quality(data_dir):
    return column_by_id(pq.read_table(f"{data_dir}/labels.parquet"), "quality")


def column_by_id(table, *columns):
    values = (
        zip(*(table[name].to_pylist() for name in columns))
        if len(columns) > 1
        else table[columns[0]].to_pylist()
    )
    by_id = dict(zip(table[0].to_pylist(), values))
    assert len(by_id) == table.num_rows
    return by_id


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "repeated_passages", "near_duplicates", "archived_pages"],
)
def test_results_match_reference_sql(results, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            results[name], connection.sql(getattr(sql, name.upper())).to_arrow_table()
        )


def test_exact_duplicates(results, texts):
    expected = {
        doc_id: (
            keep_id,
            group_size,
            doc_id == keep_id,
            sha256(brute_force.lower(texts[doc_id])),
        )
        for doc_id, (keep_id, group_size) in brute_force.exact_duplicate_groups(
            texts
        ).items()
    }
    assert (
        column_by_id(
            results["exact_duplicates"], "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


def test_token_file_contents(results, texts):
    doc_ids = sorted(texts)
    token_ids = [
        [*ids, 2]
        for ids in brute_force.reference_token_ids(
            queries.TOKENIZER_FILENAME, map(texts.get, doc_ids)
        )
    ]
    expected = {
        doc_id: (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, token_ids), initial=0), token_ids
        )
    }
    assert (
        column_by_id(results["token_file_contents"], "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_quality_counts(results, texts):
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    counts = {
        doc_id: brute_force.quality_counts(text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (*row, row[0] < 20 or 100 * row[4] > 30 * row[0])
        for doc_id, row in counts.items()
    }
    assert column_by_id(results["quality_verdicts"], *columns) == expected


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(
    results, quality
):
    verdicts = column_by_id(results["quality_verdicts"], "base_failed", "kept")
    assert (True, True) not in verdicts.values()
    kept_flags = [
        verdicts[doc_id][1]
        for doc_id, label in quality.items()
        if label == 1 and not verdicts[doc_id][0]
    ]
    assert np.mean(kept_flags) > 0.99
    assert (
        np.mean(
            [verdicts[doc_id][1] for doc_id, label in quality.items() if label == 0]
        )
        < 0.05
    )


def test_repeated_passages(results, texts):
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(brute_force.split_words(deduped)),
            sha256(deduped),
        )
        for doc_id, deduped in brute_force.remove_repeated_spans(texts).items()
    }
    assert (
        column_by_id(
            results["repeated_passages"], "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


def test_near_duplicates(results, texts):
    expected = {
        doc_id: (*group, group[1] == doc_id)
        for doc_id, group in brute_force.near_duplicate_groups(texts).items()
    }
    assert (
        column_by_id(results["near_duplicates"], "n_shingles", "component_id", "kept")
        == expected
    )


def test_archived_pages(results, data_dir):
    first_id_by_payload, expected = {}, {}
    for page_id, html in sorted(
        column_by_id(pq.read_table(f"{data_dir}/pages.parquet"), "html").items()
    ):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id] = (len(payload), sha256(payload), *record_fields)
    columns = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert column_by_id(results["archived_pages"], *columns) == expected


def test_byte_pair_round_trip(results, texts):
    encode = brute_force.tiktoken_encoding(queries.RANKS_FILENAME).encode_ordinary
    token_ids = {
        doc_id: np.array(encode(text or ""), "<u4") for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(ids), sha256(ids), sha256(texts[doc_id] or ""))
        for doc_id, ids in token_ids.items()
    }
    assert (
        column_by_id(
            results["byte_pair_round_trip"], "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


def test_source_mix(results, texts):
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert column_by_id(results["source_mix"], "size") == word_counts
    nulls_last_pdf = (
        results["source_mix"].to_pandas().fillna({"source": chr(sys.maxunicode)})
    )
    sources = dict(list(nulls_last_pdf.groupby("source")))
    totals = {
        name: int(source_pdf["size"].sum()) for name, source_pdf in sources.items()
    }
    targets = brute_force.mix_targets(
        totals, dict(zip(sources, cycle([1, 2, 3]))), sum(totals.values())
    )
    for name, source_pdf in sources.items():
        assert set(source_pdf.source_size) == {totals[name]}
        assert source_pdf.target.to_numpy() == pytest.approx(targets[name])
        assert (
            abs(source_pdf.taken.sum() - targets[name]) <= source_pdf["size"].max() / 2
        )
        assert (source_pdf.taken <= 3 * source_pdf["size"]).all()


def test_url_verdicts(results, data_dir):
    verdicts = column_by_id(results["url_verdicts"], "host", "path", "rule", "verdict")
    for page_id, url in column_by_id(
        pq.read_table(f"{data_dir}/pages.parquet"), "url"
    ).items():
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = brute_force.lower(host)
        matches = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.name), default=None)
        outcomes = (
            [(rule.name, rule.verdict)] if rule else [(None, "allow"), (None, "block")]
        )
        assert verdicts.pop(page_id) in [(host, path, *outcome) for outcome in outcomes]
    assert not verdicts


def test_quality_scores_generalize_to_holdout_set(results, texts, quality):
    scored = column_by_id(results["quality_scores"], "held_out", "score", "predicted")
    assert scored.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    holdout_labels = {
        doc_id: label
        for doc_id, label in quality.items()
        if scored[doc_id][0] and label is not None
    }
    assert (
        np.mean(
            [scored[doc_id][2] == label for doc_id, label in holdout_labels.items()]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                (scored[doc_id][1] - label) ** 2
                for doc_id, label in holdout_labels.items()
            ]
        )
        < 0.04
    )
