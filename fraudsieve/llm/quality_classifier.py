"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text.

Zstandard dictionaries are trained in pairs, on bad and on good documents. A text's compression gain is its size
with the bad dictionary minus its size with the good one, per input byte. Each pair holds out one fold, and the
out-of-fold gains fit an isotonic calibration curve from gain to probability. Scoring requires no shuffle.
"""

import base64
import json
from collections import namedtuple
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, octet_length, struct, xxhash64

from fraudsieve.llm.batches import map_batches
from fraudsieve.llm.frames import row_key, stored
from fraudsieve.llm.words import text_bytes
from fraudsieve.operators.skew import salted_join
from fraudsieve.sources import files
from fraudsieve.sources.tables import create_local_table

SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 12 * 2**20
DICTIONARY_BYTES = 2**18
# Compress in chunks; otherwise a long text would soon back-reference itself instead of the dictionary.
CHUNK_BYTES = 1024
FOLDS = 4

_COMPRESSION_LEVEL = 3
# Weight of the uncalibrated gain in the score, used to break ties on flat segments of the calibration curve.
_TIE_BREAK_WEIGHT = 0.001

_Step = namedtuple("_Step", "start end weight good")


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_compression_dictionary(texts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on ``texts``, falling back to their raw content if there is too little data."""
    chunks = [
        chunk
        for chunk in chain.from_iterable(zip_longest(*map(_split_into_chunks, texts)))
        if chunk
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:DICTIONARY_BYTES]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ],
        float,
    )


def _compute_compression_gain(
    texts: list[bytes], bad_dict: bytes, good_dict: bytes
) -> np.ndarray:
    bytes_saved = _compressed_sizes(texts, bad_dict) - _compressed_sizes(
        texts, good_dict
    )
    return bytes_saved / np.array([max(len(text), 1) for text in texts], float)


def fit_calibration_curve(
    gains: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float]]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its breakpoints."""
    values, inverse = np.unique(gains, return_inverse=True)
    steps = []
    for value, weight, good in zip(
        values, np.bincount(inverse, weights), np.bincount(inverse, weights * labels)
    ):
        start = value
        while steps and steps[-1].good / steps[-1].weight >= good / weight:
            previous = steps.pop()
            start = previous.start
            weight = weight + previous.weight
            good = good + previous.good
        steps.append(_Step(start, value, weight, good))
    return [
        (float(bound), float(step.good / step.weight))
        for step in steps
        for bound in (step.start, step.end)
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per-fold (bad, good) dictionary pairs and a calibration curve from mean compression gain to probability."""

    dictionaries: list[tuple[bytes, bytes]]
    curve: list[tuple[float, float]]

    @classmethod
    def fit(
        cls, bad: list[bytes], good: list[bytes], good_weight: float = 1.0
    ) -> "QualityModel":
        """Fit on in-memory texts. ``good_weight`` is the sample weight of a good text relative to a bad one."""
        dictionaries, gains, labels = [], [], []
        for fold in range(FOLDS):
            train_sets = (
                [text for i, text in enumerate(texts) if i % FOLDS != fold]
                for texts in (bad, good)
            )
            dictionaries.append(tuple(map(_train_compression_dictionary, train_sets)))
            for label, held_out in enumerate((bad[fold::FOLDS], good[fold::FOLDS])):
                gains.extend(_compute_compression_gain(held_out, *dictionaries[-1]))
                labels += [label] * len(held_out)
        curve = fit_calibration_curve(
            np.array(gains), np.array(labels), np.where(labels, good_weight, 1.0)
        )
        return cls(dictionaries, curve or [(0.0, 0.5)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        gains = np.mean(
            [_compute_compression_gain(texts, *pair) for pair in self.dictionaries],
            axis=0,
        )
        return (1 - _TIE_BREAK_WEIGHT) * np.interp(
            gains, *zip(*self.curve)
        ) + _TIE_BREAK_WEIGHT * (1 + np.tanh(gains)) / 2

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        dictionaries = [
            [base64.b64encode(content).decode() for content in pair]
            for pair in self.dictionaries
        ]
        files.write_text(
            spark, path, json.dumps({"dictionaries": dictionaries, "curve": self.curve})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        payload = json.loads(files.read_text(spark, path))
        dictionaries = [
            tuple(map(base64.b64decode, pair)) for pair in payload["dictionaries"]
        ]
        return cls(dictionaries, list(map(tuple, payload["curve"])))


def _draw(
    labelled: DataFrame, max_documents: int, byte_budget: int
) -> list[tuple[int, int]]:
    """Deterministically sample up to ``max_documents`` row keys, skipping rows over the remaining ``byte_budget``."""
    keys = []
    for row in labelled.orderBy(xxhash64("key"), "key").take(max_documents):
        if row.size <= byte_budget:
            keys.append(tuple(row.key))
            byte_budget -= row.size
    return keys


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a deterministic sample of whole documents, capped at ``sample_documents`` and
    ``sample_bytes`` per class. Class priors are computed over all labelled documents.

    Null IDs, null labels and IDs with conflicting labels are ignored, and duplicate rows count once. With
    only one class, every text scores close to that label; with no labelled data, close to 0.5.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    doc_sizes = stored(
        docs.select(
            "doc_id", row_key(), octet_length(text_bytes()).alias("size")
        ).distinct()
    )
    labelled = stored(
        salted_join(doc_sizes, doc_labels.filter(col("quality").isin(0, 1)), "doc_id")
    )
    class_counts = dict(labelled.groupBy("quality").count().collect())
    bad, good = (
        _draw(labelled.filter(col("quality") == label), sample_documents, sample_bytes)
        for label in (0, 1)
    )

    sample_keys = create_local_table(
        docs.sparkSession, bad + good, "doc_id long, content long"
    ).select(struct("*").alias("key"))
    sample = (
        docs.select(row_key(), text_bytes())
        .join(broadcast(sample_keys), "key", "semi")
        .distinct()
    )
    text_by_key = {tuple(key): bytes(text) for key, text in sample.collect()}
    good_weight = (
        (class_counts[1] / len(good)) / (class_counts[0] / len(bad))
        if bad and good
        else 1.0
    )
    return QualityModel.fit(
        [text_by_key[key] for key in bad],
        [text_by_key[key] for key in good],
        good_weight,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is good based only on its full text.

    Null and empty texts are scored with a compression gain of 0, and identical texts get identical scores.
    Duplicate rows and null IDs are preserved. Empty input produces empty output, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": model.scores(batch["text"].to_pylist()),
        }

    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes()),
        score_batch,
        "doc_id long, score double",
    )
