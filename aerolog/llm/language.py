"""The language of a text, by averaged subword embeddings.

Every run of two to four bytes inside a word (or at its edge) is hashed to one
of ``BUCKETS`` embeddings; their mean over the text goes through a linear layer
and a softmax. Both are trained by stochastic gradient descent. Since all of it
is linear up to the softmax, a trained model is one row of class scores for
each bucket, and a text's scores are their mean.

Scores are calibrated by a temperature, and a floor below which a prediction is
rejected is set so that accepted ones reach ``PRECISION``, both on documents
that training has not seen.

Defined cases: a null text, or one without a letter, is ``und`` with score 0,
as is every text when there was nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.flattext import byte_class, flat, lower_ascii, slices
from aerolog.llm.learning import labelled_sample
from aerolog.llm.rows import ID, TEXT

BUCKETS, DIMENSIONS = 1 << 15, 16
EPOCHS, STEP = 4, 2.0
CHECK_EVERY = 5  # every so many-th labelled document calibrates
PRECISION = 0.99
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row for each bucket, a column for each language
    floor: float


def _letters() -> np.ndarray:
    """Maps A-Z to a-z, keeps a-z and all bytes of other scripts, and makes the rest spaces."""
    table = lower_ascii()
    table[~byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))] = 0x20
    return table


def _subwords(data: np.ndarray, offsets: np.ndarray):
    """For each length, the buckets of all subwords and each text's first one."""
    text = _letters()[data].astype(np.uint32)
    inner = text != 0x20
    doc_of = np.zeros(len(data), np.int32)
    np.add.at(doc_of, offsets[1:-1][offsets[1:-1] < len(data)], 1)
    doc_of = np.cumsum(doc_of)
    for n in (2, 3, 4):
        last = len(text) - n + 1
        if last <= 0:
            continue
        value, good = text[:last].copy(), doc_of[:last] == doc_of[n - 1 :]
        for k in range(1, n):
            value = (value << np.uint32(8)) | text[k : k + last]
            if k < n - 1:
                good &= inner[k : k + last]
        if n == 2:
            good &= inner[:last] | inner[1:]
        at = np.flatnonzero(good)
        bucket = ((value[at] + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        yield bucket, np.searchsorted(at, offsets)


def _class_scores(data: np.ndarray, offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Each text's mean class scores over its subwords."""
    total, count = np.zeros((len(offsets) - 1, scores.shape[1])), np.zeros(len(offsets) - 1)
    for buckets, first in _subwords(data, offsets):
        count += np.diff(first)
        for c in range(scores.shape[1]):
            sums = np.append(0, np.cumsum(scores[:, c][buckets], dtype=np.float64))
            total[:, c] += sums[first[1:]] - sums[first[:-1]]
    return total / np.maximum(count, 1)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: pa.Table, seed: int = 7) -> LanguageModel:
    """Learns from (text, label) rows."""
    labels = sample["label"].to_pylist()
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)
    target = np.array([languages.index(label) for label in labels])
    documents = []
    for text in sample["text"].to_pylist():
        data = np.frombuffer(text.encode(), np.uint8)
        found = [b for b, _ in _subwords(data, np.array([0, len(data)]))]
        buckets, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint32), return_counts=True)
        documents.append((buckets, counts / max(counts.sum(), 1)))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    check = np.arange(len(labels)) % CHECK_EVERY == 0
    train = np.flatnonzero(~check) if (~check).any() else np.arange(len(labels))
    weight = 1 / np.maximum(np.bincount(target[train], minlength=len(languages)), 1)
    weight *= len(train) / len(languages)  # rare languages count as much as common ones
    for epoch in range(EPOCHS):
        for i in rng.permutation(train):
            buckets, share = documents[i]
            mean = share @ embeddings[buckets]
            wrong = _softmax(mean @ layer)
            wrong[target[i]] -= 1
            wrong *= STEP * min(weight[target[i]], 10.0) * (1 - epoch / EPOCHS)
            back = layer @ wrong
            layer -= np.outer(mean, wrong)
            embeddings[buckets] -= len(buckets) ** 0.5 * np.outer(share, back)
    scores = embeddings @ layer
    if not check.any():
        return LanguageModel(languages, scores, 0.0)
    held = np.array([documents[i][1] @ scores[documents[i][0]] for i in np.flatnonzero(check)])
    right = target[check]
    scales = 2.0 ** np.arange(-3, 6, 0.5)
    loss = [-np.log(_softmax(held * s)[np.arange(len(right)), right] + 1e-12).mean() for s in scales]
    scale = scales[int(np.argmin(loss))]
    chance = _softmax(held * scale)
    best, good = chance.max(axis=1), chance.argmax(axis=1) == right
    order = np.argsort(-best)
    precise = np.cumsum(good[order]) / np.arange(1, len(order) + 1) >= PRECISION
    floor = best[order][np.flatnonzero(precise)[-1]] if precise.any() else 1.0
    return LanguageModel(languages, scores * scale, float(floor))


def fit_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learns from a bounded sample (see ``learning``) of the documents named in ``labels`` (id, label)."""
    return fit(labelled_sample(docs, labels, id_col, text_col))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, language, score, accepted) for each whole text; ``accepted`` is false where the score is under the floor."""
    letter = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(f"`{id_col}`").alias(ID), F.when(letter, F.col(f"`{text_col}`")).alias(TEXT))
    languages, table, floor = model.languages, model.scores.astype(np.float32), model.floor

    def run(batches):
        for batch in slices(batches, TEXT):
            known = batch.column(TEXT).is_valid().to_numpy(zero_copy_only=False) & bool(languages)
            if languages:
                chance = _softmax(_class_scores(*flat(batch.column(TEXT)), table))
                names, best = np.array(languages, object)[chance.argmax(axis=1)], chance.max(axis=1)
            else:
                names, best = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            best = np.where(known, best, 0.0)
            names[~known] = UNKNOWN
            yield pa.record_batch([batch.column(ID), pa.array(names, pa.string()), pa.array(best), pa.array(known & (best >= floor))], names=[ID, "language", "score", "accepted"])

    return rows.mapInArrow(run, f"{ID} {rows.schema[ID].dataType.simpleString()}, language string, score double, accepted boolean")
