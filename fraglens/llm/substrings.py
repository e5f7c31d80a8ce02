"""Substring de-duplication with fixed-block anchors.

Every document is cut into non-overlapping blocks of seven words, which are indexed.
All rolling windows of seven words are looked up in the index. A repeat of thirteen
words or more covers a whole block of either document, so it is always found, and it
is then extended to the maximal exact repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraglens.llm.repeats import answered, ranges, remove_repeats
from fraglens.llm.words import Words, sequences, windows

LENGTH = 13


class FixedBlocks:
    """Blocks at every ``size``-th word, probed with every rolling window."""

    def __init__(self, size: int) -> None:
        self.size = size

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        start, text = windows(words.bounds, self.size)
        block = (start - words.bounds[:-1][text]) % self.size == 0
        return start, text, block, sequences(words.hashes, self.size)[start]

    def send(self, words: Words, bits: int) -> list[tuple[int, bytes, bytes]]:
        # 32 bits below the bucket's: a false match only costs a comparison later.
        _, _, block, hashes = self._windows(words)
        keys = np.unique(hashes)
        indexed = np.isin(keys, hashes[block])
        short = (keys >> np.uint64(32 - bits)).astype(np.uint32)
        return [(b, short[lo:hi].tobytes(), np.packbits(indexed[lo:hi]).tobytes()) for b, lo, hi in ranges(keys, bits)]

    def compare(self, table: pa.Table) -> list[bytes]:
        """Whether another chunk has indexed the window as a block."""
        keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        blocks = [np.unpackbits(np.frombuffer(e, np.uint8), count=len(k)).astype(bool) for k, e in zip(keys, table["extra"].to_pylist())]
        chunks = table["chunk"].to_pylist()
        indexed, place = np.unique(np.concatenate([k[b] for k, b in zip(keys, blocks)]), return_inverse=True)
        owner = np.repeat(chunks, [int(b.sum()) for b in blocks])
        low, high = np.full(len(indexed) + 1, np.iinfo(np.int64).max), np.full(len(indexed) + 1, -1)
        np.minimum.at(low, place, owner)
        np.maximum.at(high, place, owner)
        out = []
        for chunk, own in zip(chunks, keys):
            at = np.searchsorted(indexed, own)
            there = np.append(indexed, 0)[at] == own
            out.append(np.packbits(there & (at < len(indexed)) & ((low[at] != chunk) | (high[at] != chunk))).tobytes())
        return out

    def repeated(self, words: Words, bits: int, answers: dict[int, bytes]) -> np.ndarray:
        start, text, block, hashes = self._windows(words)
        keys, place = np.unique(hashes, return_inverse=True)
        low, high = np.full(len(keys), len(words.bounds)), np.full(len(keys), -1)
        np.minimum.at(low, place[block], text[block])
        np.maximum.at(high, place[block], text[block])
        near = (high[place] >= 0) & ((low[place] != text) | (high[place] != text))
        hit = np.zeros(len(words.hashes), bool)
        hit[start] = near | answered(keys, bits, answers)[place]
        return hit


def remove_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut passages of ``length`` words or more that also occur in an earlier document.

    Per text of ``docs`` (``doc_id``, ``text``): ``n_words``, ``n_removed`` and ``kept``.
    Words are runs of non-blank characters, compared as written. Null, empty and blank
    texts have no words; texts shorter than ``length`` words keep all. Other columns are
    ignored; an empty table gives an empty table.
    """
    return remove_repeats(docs, length, FixedBlocks((length + 1) // 2))
