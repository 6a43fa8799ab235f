"""Tests for the compression-based quality classifier. Low-quality samples are corrupted synthetic text."""

import zlib

import numpy as np
import pytest

from fraudsieve.llm import queries
from fraudsieve.llm.quality_classifier import (
    QualityModel,
    fit_calibration_curve,
    score_quality,
    train_quality_model,
)
from fraudsieve.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_row_multiset,
    join_passages,
)
from tests.support import collect_as_dict


def sample_text(seed, is_high_quality, length=80):
    return (
        join_passages(generate_words(seed, length))
        if is_high_quality
        else "$$$ ".join(generate_words(seed, length)).upper()
    )


def labels(spark, rows):
    return create_local_table(spark, list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(n, sample_text(n, n % 4)) for n in range(200)])


@pytest.fixture(scope="module")
def model(spark, docs):
    return train_quality_model(
        docs,
        labels(spark, ((n, int(n % 4 > 0)) for n in range(200))),
        sample_documents=40,
    )


def test_classifies_unseen_texts_without_truncating_long_ones(spark, model):
    mostly_low_quality = sample_text(1, True, 2_000) + sample_text(2, False, 60_000)
    rows = [
        *((n, sample_text(n, n % 2)) for n in range(1_000, 1_040)),
        (2_000, mostly_low_quality),
    ]
    scores = collect_as_dict(
        score_quality(documents(spark, rows), model), "doc_id", "score"
    )
    assert all(
        score > 0.9 if doc_id % 2 else score < 0.15 for doc_id, score in scores.items()
    )


def test_calibration_pools_adjacent_violators_until_monotonic():
    curve = fit_calibration_curve(
        np.array([4, 1, 2, 3, 3, 5]),
        np.array([1, 0, 1, 0, 1, 1]),
        np.array([1, 1, 2, 1, 1, 1]),
    )
    assert curve == [(1, 0), (1, 0), (2, 0.75), (3, 0.75), (4, 1), (5, 1)]


def test_scores_are_calibrated_with_noisy_labels_and_unequal_class_sampling(spark):
    docs = documents(spark, [(n, sample_text(n, n % 2, 40)) for n in range(3_000)])
    positive_rates = np.array([0.5, 0.95])
    noisy_labels = np.random.default_rng(0).random(3_000) < np.resize(
        positive_rates, 3_000
    )
    model = train_quality_model(
        docs,
        labels(spark, enumerate(noisy_labels.astype(int).tolist())),
        sample_documents=400,
    )
    scores = model.scores([sample_text(-n, n % 2, 40).encode() for n in range(2, 402)])
    assert scores.mean() == pytest.approx(positive_rates.mean(), abs=0.06)
    assert scores[::2].mean() < 0.65 and scores[1::2].mean() > 0.85


def test_every_row_is_scored_using_only_its_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one", None)]
    scores = to_row_multiset(
        score_quality(documents(spark, rows), model), "doc_id", "score"
    )
    scores_by_id = dict(scores.keys())
    assert scores.total() == len(rows) and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    assert scores_by_id[0] == scores_by_id[1] and scores[3, scores_by_id[None]] == 2


def test_model_save_load_round_trips(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    assert QualityModel.load(spark, f"{tmp_path}/model.json") == model


@pytest.mark.parametrize(
    ("answers", "score"),
    [
        ([(1, None), (None, 1), (2, 0), (2, 1), (999, 1)], 0.5),
        ([(1, 1), (1, 1), (2, 1)], 1),
        ([(4, 0)], 0),
    ],
    ids=["nothing usable", "only good", "only bad"],
)
def test_scores_are_constant_when_a_class_is_missing(spark, docs, answers, score):
    model = train_quality_model(docs, labels(spark, answers))
    assert model.scores([b"", sample_text(0, True).encode(), b"$$$"]) == pytest.approx(
        score, abs=0.001
    )


def test_training_sample_respects_byte_limit(spark, docs, monkeypatch):
    monkeypatch.setattr(QualityModel, "fit", lambda *args: args)
    negatives, positives, _ = train_quality_model(
        docs, labels(spark, ((n, n % 2) for n in range(200))), sample_bytes=5_000
    )
    assert all(
        4_000 < sum(map(len, texts)) <= 5_000 for texts in (negatives, positives)
    )


def test_held_out_labels_never_affect_scores(spark, docs, tmp_path):
    def compute_scores(flip):
        label_rows = (
            (n, int((n % 4 > 0) != (flip and zlib.crc32(str(n).encode()) % 5 == 0)))
            for n in range(200)
        )
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        docs.write.parquet(f"{tmp_path}/{flip}/documents.parquet")
        return collect_as_dict(
            queries.quality_scores(spark, f"{tmp_path}/{flip}"), "doc_id", "score"
        )

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    assert score_quality(
        empty_df, train_quality_model(empty_df, labels(spark, []))
    ).isEmpty()
