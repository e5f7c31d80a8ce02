"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte n-grams, hashed into a fixed number
of buckets, followed by a linear softmax. The model is trained in numpy by stochastic
gradient descent on a bounded sample of labelled texts. A part of the sample is held
back to calibrate the scores (temperature) and the evidence below which a prediction is
rejected. Evidence is the best language's logit: a softmax always prefers some language,
but the n-grams of an unknown one say little for any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import portions, slices, utf8

#: Labelled texts that a model is trained on at most.
TRAINING_TEXTS = 4000
#: Texts are rejected below ``SLACK`` of the evidence that all but a share ``REJECTED`` of right predictions have.
REJECTED = 0.0005
SLACK = 0.8
UNKNOWN = "und"

_BITS = 15
_SIZE = 16
_ORDERS = (2, 3, 4)
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

# A-Z count as a-z; digits, punctuation and control characters as one blank.
_FOLD = np.array([b | 0x20 if chr(b | 0x20).isalpha() or b > 127 else 0x20 for b in range(256)], np.uint32)
_FOLD[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """``scores`` has the logit of each language per bucket; a text's logits are their mean."""

    languages: list[str]
    scores: np.ndarray
    reject_below: float


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte."""
    folded = _FOLD[data]
    code = np.full(len(data) - order + 1, order, np.uint32)
    for k in range(order):
        code = (code ^ folded[k : len(data) - order + 1 + k]) * _MIX[k]
        code ^= code >> np.uint32(15)
    return code >> np.uint32(32 - _BITS)


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    grams = [_grams(data, n) for n in _ORDERS if len(data) >= n]
    counts = np.bincount(np.concatenate(grams)) if grams else np.zeros(0)
    own = np.flatnonzero(counts)
    return own, (counts[own] / max(1, counts.sum())).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 1.0, seed: int = 0) -> Model:
    """Train on labelled texts; every fifth one only calibrates."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((1 << _BITS, 0), np.float32), -np.inf)
    labels = np.array([names.index(x) for x in languages])
    bags = [_bag(t) for t in texts]
    rng = np.random.default_rng(seed)
    subwords = rng.uniform(-1 / _SIZE, 1 / _SIZE, (1 << _BITS, _SIZE)).astype(np.float32)
    weights = np.zeros((_SIZE, len(names)), np.float32)
    order = rng.permutation(len(texts))
    tuning, training = order[::5], order[np.arange(len(order)) % 5 > 0]
    steps, done = max(1, epochs * len(training)), 0
    for _ in range(epochs):
        for i in rng.permutation(training):
            own, share = bags[i]
            pace = rate * (1 - done / steps)
            done += 1
            mean = share @ subwords[own]
            error = _softmax(mean @ weights)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= pace * np.outer(mean, error)
            # The mean spreads one gradient over all n-grams; the number of them undoes that.
            subwords[own] -= pace * np.minimum(share * len(own), 5)[:, None] * back / np.sqrt(len(own) or 1)
    scores = subwords @ weights
    logits = np.array([bags[i][1] @ scores[bags[i][0]] for i in tuning])
    truth = labels[tuning]
    losses = {t: -np.log(_softmax(logits * t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in 2.0 ** np.arange(-4, 7)}
    best = min(losses, key=losses.get)
    right = logits.max(1)[logits.argmax(1) == truth] * best
    limit = np.quantile(right, REJECTED) if len(right) and len(names) > 1 else -np.inf
    return Model(names, (scores * best).astype(np.float32), float(limit * SLACK if limit > 0 else limit))


def train(labelled: DataFrame, sample: int = TRAINING_TEXTS) -> Model:
    """Fit on whole texts of ``labelled`` (``doc_id``, ``text``, ``lang``), at most ``sample`` of them.

    The sample is drawn by a hash of ``doc_id``, so it is the same in every run. Rows
    without a text or a language are left out.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    drawn = usable.orderBy("draw", "doc_id").limit(sample).select("doc_id")
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def _predict(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            n = len(offsets) - 1
            sums, counts = np.zeros((n, len(model.languages))), np.zeros(n)
            for lo, hi in slices(offsets, 1 << 18):
                part, cuts = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                for order in _ORDERS:
                    (full,) = np.nonzero(np.diff(cuts) >= order)
                    if len(full) and model.languages:
                        values = np.vstack((model.scores[_grams(part, order)], np.zeros((order, len(model.languages)), np.float32)))
                        ends = np.stack((cuts[full], cuts[full + 1] - order + 1), 1).ravel()
                        sums[lo + full] += np.add.reduceat(values, ends)[::2]
                        counts[lo + full] += np.diff(cuts)[full] - order + 1
            if model.languages:
                logits = sums / np.maximum(counts, 1)[:, None]
                best, score, evidence = logits.argmax(1), _softmax(logits).max(1), logits.max(1)
            else:
                best, score, evidence = np.zeros(n, int), np.zeros(n), np.zeros(n)
            blank = ~batch["letters"].to_numpy(zero_copy_only=False).astype(bool)
            best[blank], score[blank] = len(model.languages), 0.0
            rejected = blank | (evidence < model.reject_below)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names.take(pa.array(best)), pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    return run


def identify_language(docs: DataFrame, model: Model) -> DataFrame:
    """Per text of ``docs`` (``doc_id``, ``text``): ``lang_pred``, its ``score`` from 0 to 1, and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected; others are
    rejected when the evidence is below the model's calibrated limit. Only the text decides.
    A model without languages predicts ``und`` throughout.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        _predict(shared), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def drop_unidentified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the texts whose language the model rejects, all columns unchanged."""
    rejected = identify_language(docs, model).where("rejected").select("doc_id")
    return docs.join(stored(rejected, "unidentified"), "doc_id", "left_anti").select(*docs.columns)
