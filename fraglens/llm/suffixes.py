"""De-duplication of long passages with a sparse suffix array.

Only suffixes at content-selected places are kept: a place is selected if the hash of
the eight words there is the smallest among its neighbours, so equal passages select
equal places wherever they stand. The suffixes are sorted by the words they start with
and compared with their neighbours in that order. Where neighbours agree, the match is
extended left and right.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraglens.llm.repeats import answered, ranges, remove_repeats
from fraglens.llm.words import Words, sequences, windows

LENGTH = 50
SEED_WORDS = 8


class SelectedSuffixes:
    """Suffixes at the minimisers of all windows of ``length`` words."""

    def __init__(self, length: int) -> None:
        self.size = min(SEED_WORDS, length)
        self.among = length - self.size + 1

    def _selected(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Selected places, sorted by the hash of their first words, and those hashes."""
        hashes = sequences(words.hashes, self.size)
        start, _ = windows(words.bounds, self.size + self.among - 1)
        if not len(start):
            return start, np.zeros(0, np.uint64)
        least = np.lib.stride_tricks.sliding_window_view(hashes, self.among)
        places = np.unique(np.concatenate([part + least[part].argmin(1) for part in np.array_split(start, len(start) // 65536 + 1)]))
        order = np.argsort(hashes[places], kind="stable")
        return places[order], hashes[places][order]

    def send(self, words: Words, bits: int) -> list[tuple[int, bytes, bytes]]:
        _, keys = self._selected(words)
        return [(b, keys[lo:hi].tobytes(), b"") for b, lo, hi in ranges(keys, bits)]

    def compare(self, table: pa.Table) -> list[bytes]:
        """Merge the chunks' sorted suffixes and see which agree with a neighbour."""
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        equal = keys[order][1:] == keys[order][:-1]
        agree = np.zeros(len(keys), bool)
        agree[order] = np.concatenate(([False], equal)) | np.concatenate((equal, [False]))
        return [np.packbits(x).tobytes() for x in np.split(agree, np.cumsum([len(p) for p in parts])[:-1])]

    def repeated(self, words: Words, bits: int, answers: dict[int, bytes]) -> np.ndarray:
        places, keys = self._selected(words)
        hit = np.zeros(len(words.hashes), bool)
        hit[places] = answered(keys, bits, answers)
        return hit


def remove_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut passages of ``length`` words or more that also occur in an earlier document.

    Returns the same columns as ``substrings.remove_substrings`` and treats odd texts
    alike; it sends far fewer hashes but suits long passages only.
    """
    return remove_repeats(docs, length, SelectedSuffixes(length))
