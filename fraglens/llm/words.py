"""Words of Arrow text columns as 64-bit hashes, computed in numpy.

The text operators run inside Spark tasks over Arrow batches or groups. Word
boundaries are ASCII bytes, so UTF-8 text is split without decoding it. Word and
word-sequence hashes are differences of running polynomial sums modulo 2**64,
which cost the same for every length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each byte counts as."""

    inside: np.ndarray
    value: np.ndarray


def _alphabet(separators: set[int], fold_case: bool) -> Alphabet:
    inside = np.array([b not in separators for b in range(256)])
    value = _BYTE_VALUE.copy()
    if fold_case:
        value[65:91] = value[97:123]
    return Alphabet(inside, value)


_BLANKS = {0x20, *range(0x09, 0x0E)}
#: Words between blanks, as written.
VERBATIM = _alphabet(_BLANKS, False)
#: Words between blanks, A-Z in lower case.
FOLDED = _alphabet(_BLANKS, True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case.
PLAIN = _alphabet({b for b in range(128) if not chr(b).isalnum()}, True)


class Words(NamedTuple):
    """Words of many texts: hashes in order, and where each text's words start.

    ``bounds`` has one entry more than there are texts. ``first`` and ``last`` are the
    byte offsets of each word's start and end in ``data``, the texts' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes of a text column and the n + 1 offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding up to ``limit`` units each (a longer text stands alone)."""
    lo, n = 0, len(bounds) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 * _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, which bounds the arrays built from each."""
    for batch in batches:
        if batch.num_rows:
            for lo, hi in slices(utf8(batch[column])[1], size):
                yield batch.slice(lo, hi - lo)


def split_words(column: pa.Array | pa.ChunkedArray, alphabet: Alphabet) -> Words:
    """The words of every text of ``column``."""
    data, offsets = utf8(column)
    hashes, first, last = [], [], []
    for lo, hi in slices(offsets, _SLICE_BYTES):
        at, end = int(offsets[lo]), int(offsets[hi])
        part = data[at:end]
        if not len(part):
            continue
        cuts = offsets[lo : hi + 1] - at
        inside = alphabet.inside[part]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        heads = cuts[:-1][cuts[:-1] < len(part)]
        opens[heads] = inside[heads]
        tails = cuts[1:][cuts[1:] > 0] - 1
        closes[tails] = inside[tails]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(alphabet.value[part] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64) * _STEP))
        first.append(a + at)
        last.append(b + at)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    first = join(first, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(first, offsets), first, join(last, np.int64), data)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, text boundaries ignored."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n] + np.uint64(length * int(_STEP) % 2**64))


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text number of every window of ``length`` words inside one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + bounds[:-1][text], text


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct word sequences of each text, and the bounds of each text's set.

    A text with fewer words than ``length``, but not none, has its whole sequence as one.
    """
    sizes = np.diff(words.bounds)
    start, text = windows(words.bounds, length)
    found, owner = [sequences(words.hashes, length)[start]], [text]
    for short in range(1, length):
        (own,) = np.nonzero(sizes == short)
        if len(own):
            found.append(sequences(words.hashes, short)[words.bounds[own]])
            owner.append(own)
    values, owner = np.concatenate(found), np.concatenate(owner)
    if len(found) > 1:
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    cuts = np.searchsorted(owner, np.arange(len(sizes) + 1))
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        values[lo:hi].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate(([0], np.cumsum(new)))[cuts]
