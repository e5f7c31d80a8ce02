"""Groups of texts with similar SimHash fingerprints, found by a range join on bit counts.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of
the text's three-word shingles. Two texts are linked when their fingerprints differ in at
most ``DISTANCE`` = 3 bits; a group is a set of texts connected by links.

1. Equal fingerprints form a class first, so copies are never compared.
2. A fingerprint is cut into 32 segments of two bits and mapped to the number of bits set
   in each. The Manhattan distance of two such count vectors is never more than the number
   of bits in which the fingerprints differ.
3. Of linked fingerprints one half of the vector, 16 counts, therefore differs by at most
   one. Each half is a cell of a grid: a fingerprint enters its own cell and those one step
   up, and so meets every fingerprint within reach in at least one cell.
4. Fingerprints that meet are compared bit by bit.

A fingerprint enters 26 cells on average, at 24 bytes each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fraglens.llm.tables import stored
from fraglens.llm.words import mix, portions, utf8
from fraglens.operators.graph import connected_components

SHINGLE = 3
SEED = 42
DISTANCE = 3
#: Bytes of text split into words at a time.
RUN_BYTES = 1 << 20
#: Cell entries compared in one task.
TASK_ENTRIES = 2_000_000
#: Cells with more entries are searched breadth first.
WIDE_CELL = 64

_BLANK = re.compile(rb"[\x20\x09-\x0d]")
_PAIRS = np.uint64(0x5555555555555555)
_HALF = np.uint64(32)
_STEPS = np.uint64(1) << np.arange(0, 32, 2, dtype=np.uint64)


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``RUN_BYTES``; each run repeats the last words of the one before."""
    start, words = 0, []
    while start < len(text):
        blank = _BLANK.search(text, start + RUN_BYTES)
        end = blank.start() if blank else len(text)
        words = words[1 - SHINGLE :] + text[start:end].lower().split()
        yield words
        start = end


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's word shingles, repeats included; zero for a text without words."""
    total, ones = 0, np.zeros(64, np.int64)
    words: list[bytes] = []
    for words in _word_runs(text):
        hashes = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[k:] for k in range(SHINGLE)))]
        total += len(hashes)
        ones += np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        data, at = utf8(batch["text"])
        found = np.array([fingerprint(data[a:b].tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text, the 64 bits as a signed integer."""
    return docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long")


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells that each fingerprint enters: (cell, number of the fingerprint)."""
    counts = prints - ((prints >> np.uint64(1)) & _PAIRS)
    found, owner = [], []
    for half in range(2):
        own = (counts >> (_HALF * np.uint64(half))) & np.uint64(0xFFFFFFFF)
        above = own[:, None] + _STEPS
        # A segment of two bits has no count above two.
        room = (own[:, None] & (_STEPS * np.uint64(2))) == 0
        found += [own | np.uint64(half) << _HALF, above[room] | np.uint64(half) << _HALF]
        owner += [np.arange(len(prints)), np.nonzero(room)[0]]
    return mix(np.concatenate(found)), np.concatenate(owner)


def _enter_cells(buckets: int):
    """Entries of the cells in each batch, sorted and packed by cell range."""
    limits = (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = batch["fingerprint"].to_numpy().view(np.uint64), batch["first_id"].to_numpy()
            found, owner = cells(prints)
            order = np.argsort(found)
            found, owner = found[order], owner[order]
            cuts = [0, *np.searchsorted(found, limits).tolist(), len(found)]
            parts = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _, _ in parts], pa.int32()),
                    pa.array([found[lo:hi].tobytes() for _, lo, hi in parts], pa.binary()),
                    pa.array([prints[owner[lo:hi]].tobytes() for _, lo, hi in parts], pa.binary()),
                    pa.array([ids[owner[lo:hi]].tobytes() for _, lo, hi in parts], pa.binary()),
                ],
                ["bucket", "cells", "prints", "ids"],
            )

    return run


def _search(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of a cell the number of the first one it is connected to by links.

    Each one reached is compared with those not reached yet, so a cell full of similar
    fingerprints takes few steps and no list of its pairs.
    """
    group, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= DISTANCE
            if near.any():
                group[left[near]] = root
                queue.extend(left[near].tolist())
                left = left[~near]
    return group


def _tie(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Join the groups of ``u`` and ``v``; ``label`` names the smallest member of each node's group."""
    while True:
        one, two = label[u], label[v]
        apart = one != two
        if not apart.any():
            return
        u, v, one, two = u[apart], v[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label[label] != label).any():
            label[:] = label[label]


def _links(table: pa.Table) -> pa.Table:
    """Ids of fingerprints connected within a range of cells, each tied to the smallest one only."""
    cell, prints, ids = (
        np.frombuffer(b"".join(table[name].to_pylist()), kind)
        for name, kind in (("cells", np.uint64), ("prints", np.uint64), ("ids", np.int64))
    )
    order = np.argsort(cell)
    cell, prints, ids = cell[order], prints[order], ids[order]
    edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
    sizes = np.diff(edges)
    nodes, place = np.unique(ids, return_inverse=True)
    label = np.arange(len(nodes))
    wide = sizes > WIDE_CELL
    for lo, hi in zip(edges[:-1][wide].tolist(), edges[1:][wide].tolist()):
        _tie(label, place[lo:hi], place[lo + _search(prints[lo:hi])])
    # All other cells at once: every entry with the next one of its cell, the one after it, and so on.
    room = np.repeat(edges[1:], sizes) - np.arange(len(cell))
    left = np.flatnonzero((room > 1) & ~np.repeat(wide, sizes))
    step = 1
    while len(left):
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= DISTANCE]
        _tie(label, place[near], place[near + step])
        step += 1
        left = left[room[left] > step]
    tied = label != np.arange(len(nodes))
    return pa.table({"u": nodes[tied], "v": nodes[label[tied]]})


def connected_fingerprints(classes: DataFrame) -> DataFrame:
    """Connected components of distinct fingerprints (``first_id``, ``fingerprint``), as ``node`` and ``component``.

    Fingerprints without a link are absent.
    """
    buckets = max(1, -(-classes.count() * 26 // TASK_ENTRIES))
    entered = classes.mapInArrow(_enter_cells(buckets), "bucket int, cells binary, prints binary, ids binary")
    return connected_components(entered.groupBy("bucket").applyInArrow(_links, "u long, v long"))


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its fingerprint and its group.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the smallest ``doc_id``
    of the group. Words are runs of non-blank characters with A-Z in lower case. A text of
    one or two words has its whole sequence as one shingle. Null, empty and blank texts have
    the fingerprint zero and are linked like any other. Texts of any length count as a whole,
    repeated rows each give a row, other columns are ignored, and an empty table gives an
    empty table.
    """
    printed = stored(fingerprints(docs), "fingerprints")
    classes = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    groups = connected_fingerprints(classes).toDF("first_id", "group_id")
    named = classes.join(groups, "first_id", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
