"""Text quality by compression.

Two Zstandard dictionaries are built, from documents labelled good and bad. A
text that resembles the good ones is packed smaller with the good dictionary;
the difference of the two packed sizes, divided by the text's size, is turned
into a probability by a logistic curve fitted on labelled documents that the
dictionaries have not seen. The curve also takes in how well the text packs at
all, since rarer languages pack worse, and how short it is, since a few words
say little either way.

Defined cases: null and empty texts get the score of a text of no bytes. If
one class has no labelled documents every score is the share of good ones, or
one half when nothing is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.llm.flattext import slices
from aerolog.llm.learning import labelled_sample
from aerolog.llm.rows import free_name, schema_with

DICTIONARY_BYTES = 262_144
LEVEL = 9
# Every so many-th labelled document fits the curve, the others the dictionaries.
CURVE_EVERY = 4
# Bytes at which a text counts as half short.
SHORT = 64


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of the size difference, the packed size, shortness, and alone


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    packed = zstandard.ZstdCompressionDict(content) if content else None
    if packed:
        packed.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=packed, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary or, where there are too few texts to train one, the texts themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _features(good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor, texts: list[bytes]) -> np.ndarray:
    sizes = [(len(bad.compress(t)), len(good.compress(t)), len(t)) for t in texts]
    with_bad, with_good, plain = np.array(sizes, float).reshape(-1, 3).T
    room = plain + SHORT
    return np.column_stack([100 * (with_bad - with_good) / room, 10 * with_good / room, SHORT / room, np.ones(len(texts))])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularized logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(sample: pa.Table, odds: float | None = None) -> CompressionModel:
    """Learns from (text, label) rows, where label 1 is good.

    ``odds`` is the number of good documents for each bad one where the model
    will be used, by default that of the sample.
    """
    texts = [t.encode() for t in sample["text"].to_pylist()]
    labels = np.array(sample["label"].to_pylist(), float)
    curve = np.arange(len(texts)) % CURVE_EVERY == 0
    sides = [[t for t, label, c in zip(texts, labels, curve) if label == side and not c] for side in (1, 0)]
    if not all(sides):
        share = labels.mean() if len(labels) else 0.5
        return CompressionModel(b"", b"", (0.0, 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    good, bad = map(_dictionary, sides)
    x = _features(_compressor(good), _compressor(bad), [t for t, c in zip(texts, curve) if c])
    weights = _logistic(x, labels[curve])
    if odds:
        weights[-1] += np.log(odds * (labels == 0).sum() / (labels == 1).sum())
    return CompressionModel(good, bad, tuple(map(float, weights)))


def fit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> CompressionModel:
    """Learns from a bounded sample (see ``learning``) of the documents named in ``labels`` (id, label)."""
    counts = labels.agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")).first()
    odds = counts["good"] / counts["bad"] if counts["good"] and counts["bad"] else None
    return fit(labelled_sample(docs, labels, id_col, text_col), odds)


def score(docs: DataFrame, model: CompressionModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that the whole text is good."""
    score_col = free_name(docs, score_col)

    def run(batches):
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in slices(batches, text_col):
            x = _features(good, bad, [(t or "").encode() for t in batch.column(text_col).to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, schema_with(docs, score_col, T.DoubleType()))
