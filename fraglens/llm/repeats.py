"""Passages that already occur in an earlier document: the steps shared by the exact methods.

Documents are cut into chunks of a few MB in ascending order of ``doc_id``. A method
chooses anchors, short word sequences at selected places, and finds out which of them
are repeated anywhere. Around repeated anchors a repeat is extended left and right by
comparing full windows of ``length`` words. A word is removed if a window over it also
starts in a document with a smaller ``doc_id``.

What chunks send to be compared are sorted hashes packed by hash range, each once a
chunk however often it occurs there, and the answer is one bit for each. A passage that
a third of all documents share therefore costs one hash a chunk, no pairs are formed,
and texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.words import VERBATIM, Words, sequences, split_words, utf8, windows

#: Bytes of text in a chunk, and words whose hashes are compared in one task.
CHUNK_BYTES = 4 << 20
TASK_WORDS = 1 << 20

_PACKED = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("extra", pa.binary())])
_MAIL = "bucket long, chunk long, keys binary, extra binary"


class Anchors(Protocol):
    """How a method chooses places and finds the repeated ones among all documents."""

    size: int

    def send(self, words: Words, bits: int) -> list[tuple[int, bytes, bytes]]:
        """What a chunk asks of each hash range: (bucket, keys, extra)."""

    def compare(self, table: pa.Table) -> list[bytes]:
        """The answers to all that was asked of one hash range."""

    def repeated(self, words: Words, bits: int, answers: dict[int, bytes]) -> np.ndarray:
        """For every word whether a repeated anchor starts there."""


def ranges(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Parts of sorted ``keys`` that share their first ``bits`` bits: (bucket, start, end)."""
    top = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True]))) if len(keys) else np.zeros(1, int)
    return [(int(top[lo]), int(lo), int(hi)) for lo, hi in zip(cuts[:-1], cuts[1:])]


def answered(keys: np.ndarray, bits: int, answers: dict[int, bytes]) -> np.ndarray:
    """The bit that came back for each of the sorted ``keys``."""
    out = np.zeros(len(keys), bool)
    for bucket, lo, hi in ranges(keys, bits):
        out[lo:hi] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=hi - lo)
    return out


def _in_order(table: pa.Table) -> tuple[int, pa.Table, Words]:
    table = table.sort_by("doc_id")
    return table["chunk"][0].as_py(), table, split_words(table["text"], VERBATIM)


def _answers(table: pa.Table) -> dict[int, bytes]:
    return dict(zip(table["bucket"].to_pylist(), table["keys"].to_pylist()))


def _candidates(words: Words, hit: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and hash of the windows that hold a repeated anchor."""
    start, text = windows(words.bounds, length)
    before = np.concatenate(([0], np.cumsum(hit)))
    held = before[start + length - size + 1] > before[start]
    start, text = start[held], text[held]
    return start, text, sequences(words.hashes, length)[start]


def _first_chunk(table: pa.Table) -> pa.Table:
    """For every window sent, whether a smaller chunk sent it too; anchor bits pass unchanged."""
    own = table.filter(pa.compute.is_null(table["keys"]))
    asked = table.filter(pa.compute.is_valid(table["keys"]))
    parts = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
    if parts:
        keys = np.concatenate(parts)
        chunk = np.repeat(asked["chunk"].to_numpy(), [len(p) for p in parts])
        found, place = np.unique(keys, return_inverse=True)
        first = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(first, place, chunk)
        later = np.split(chunk > first[place], np.cumsum([len(p) for p in parts])[:-1])
        asked = pa.table([asked["bucket"], asked["chunk"], [np.packbits(x).tobytes() for x in later], pa.nulls(len(parts), pa.binary())], schema=_PACKED)
    return pa.concat_tables([own.select(_PACKED.names), asked.select(_PACKED.names)])


def _steps(anchors: Anchors, length: int, bits: int) -> tuple[Callable, Callable, Callable, Callable]:
    def ask(table: pa.Table) -> pa.Table:
        chunk, _, words = _in_order(table)
        sent = anchors.send(words, bits)
        return pa.table([[b for b, _, _ in sent], [chunk] * len(sent), [k for _, k, _ in sent], [e for _, _, e in sent]], schema=_PACKED)

    def compare(table: pa.Table) -> pa.Table:
        return pa.table([table["bucket"], table["chunk"], anchors.compare(table), pa.nulls(table.num_rows, pa.binary())], schema=_PACKED)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _PACKED.empty_table()
        chunk, _, words = _in_order(table)
        hit = anchors.repeated(words, bits, _answers(answers))
        keys = np.unique(_candidates(words, hit, length, anchors.size)[2])
        parts = ranges(keys, bits)
        packed = [None, *(keys[lo:hi].tobytes() for _, lo, hi in parts)]
        extra = [np.packbits(hit).tobytes(), *[None] * len(parts)]
        buckets = [chunk % (1 << bits), *(b for b, _, _ in parts)]
        return pa.table([buckets, [chunk] * len(packed), packed, extra], schema=_PACKED)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _RESULT.empty_table()
        _, table, words = _in_order(table)
        own = pa.compute.is_valid(answers["extra"])
        bitmap = answers.filter(own)["extra"][0].as_py()
        hit = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(words.hashes)).astype(bool)
        start, text, keys = _candidates(words, hit, length, anchors.size)
        keys, place = np.unique(keys, return_inverse=True)
        first = np.full(len(keys), len(words.bounds))
        np.minimum.at(first, place, text)
        again = answered(keys, bits, _answers(answers.filter(pa.compute.invert(own))))[place] | (text > first[place])
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, start[again], 1)
        np.add.at(edges, start[again] + length, -1)
        kept = np.cumsum(edges[:-1]) == 0
        cuts, (data, at) = words.bounds.tolist(), utf8(table["text"])
        texts = [b" ".join(compress(data[a:b].tobytes().split(), kept[lo:hi].tolist())) for a, b, lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), cuts[:-1], cuts[1:])]
        before = np.concatenate(([0], np.cumsum(~kept)))[words.bounds]
        return pa.table([table["doc_id"], np.diff(words.bounds), np.diff(before), pa.array(texts, pa.binary()).cast(pa.string())], schema=_RESULT)

    return ask, compare, extend, remove


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def remove_repeats(docs: DataFrame, length: int, anchors: Anchors) -> DataFrame:
    """Per text of ``docs``: ``n_words``, ``n_removed``, and ``kept``, the other words joined by blanks.

    Removed are words in a window of ``length`` words that also starts in a document with
    a smaller ``doc_id``. Texts are judged as they came, not on what is left of others.
    """
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    chunks = max(1, -(-(size or 0) // CHUNK_BYTES))
    # Words have about six bytes; the number of hash ranges is a power of two.
    bits = max(1, int(np.ceil(np.log2(max(1, (size or 0) / 6 / TASK_WORDS)))))
    shares = [k / chunks for k in range(1, chunks)]
    limits = np.unique(docs.agg(F.percentile_approx("doc_id", shares, 20 * chunks)).first()[0] or []) if shares and rows else np.zeros(0)
    number = F.pandas_udf(lambda ids: ids.__class__(np.searchsorted(limits, ids.to_numpy())), "long")
    dealt = docs.select("doc_id", "text").withColumn("chunk", number("doc_id"))
    ask, compare, extend, remove = _steps(anchors, length, bits)
    by_chunk = dealt.groupBy("chunk")
    found = by_chunk.applyInArrow(ask, _MAIL).groupBy("bucket").applyInArrow(compare, _MAIL)
    later = by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(extend, _MAIL).groupBy("bucket").applyInArrow(_first_chunk, _MAIL)
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
