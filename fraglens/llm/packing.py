"""Packing of texts into training sequences of fixed length, by conflict-constrained best fit.

A sequence never holds two pieces of one source or of one cluster of duplicates. Open
sequences (bins) are kept by the room they have left, and each carries two bitmaps:
its sources and its clusters. A piece goes to the fullest bin that has room for it and
no conflict; the search goes on to the next roomier bin until one fits, and opens a
new bin if none does. Pieces are taken longest first.

Lengths are words. Longer texts are cut into full sequences and a remainder, so no
word is lost. Pieces are dealt into groups of bounded size by a hash of ``doc_id`` and
packed independently, which costs at most the last few bins of each group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import FOLDED, VERBATIM, portions, shingle_sets, split_words

#: Words of a training sequence.
CAPACITY = 1024
#: Pieces packed together.
GROUP_PIECES = 10_000


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece (length, source bit, cluster bit), taken in the order given."""
    rooms: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for length, source, cluster in pieces:
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (sources[rooms[at][1]] & source or clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        placed.append((number, capacity - room))
        sources[number] |= source
        clusters[number] |= cluster
        if room > length:
            insort(rooms, (room - length, number))
    return placed


def _bits(values: list) -> list[int]:
    """A bit for each value that occurs more than once; null and single values conflict with nothing."""
    repeated = {v: 1 << k for k, v in enumerate(v for v, n in Counter(values).items() if n > 1 and v is not None)}
    return [repeated.get(v, 0) for v in values]


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("bin", pa.string()), ("offset", pa.int64())])


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("first_word", "ascending")]).to_pydict()
        pieces = list(zip(rows["n_words"], _bits(rows["source"]), _bits(rows["cluster"])))
        placed = best_fit(pieces, capacity)
        bins = [f"{rows['unit'][0]}-{number}" for number, _ in placed]
        return pa.table([rows["doc_id"], rows["first_word"], rows["n_words"], bins, [at for _, at in placed]], schema=_SCHEMA)

    return run


def _measure(batches):
    for batch in portions(batches):
        sizes = np.diff(split_words(batch["text"], VERBATIM).bounds)
        values, bounds = shingle_sets(split_words(batch["text"], FOLDED), 5)
        (full,) = np.nonzero(np.diff(bounds))
        clusters = np.zeros(batch.num_rows, np.int64)
        if len(full):
            clusters[full] = np.add.reduceat(values, bounds[full]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["source"], pa.array(sizes), pa.array(clusters)], ["doc_id", "source", "words", "cluster"]
        )


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each text of ``docs`` (``doc_id``, ``text``, ``source``) goes.

    One row per piece: ``n_words`` words of ``doc_id`` from ``first_word`` on stand in
    sequence ``bin`` from ``offset`` on. Every word is placed exactly once; texts without
    words (null, empty, blank) have no row. Duplicate clusters are texts with the same set
    of five-word shingles, case ignored. A null source conflicts with nothing. Other
    columns are ignored.
    """
    measured = stored(
        docs.select("doc_id", "text", "source").mapInArrow(_measure, "doc_id long, source string, words long, cluster long"), "text-lengths"
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("words") - 1, F.lit(capacity).cast("long"))
    pieces = measured.where("words > 0").select("doc_id", "source", "cluster", "words", F.explode(starts).alias("first_word"))
    pieces = pieces.withColumn("n_words", F.least(F.lit(capacity), F.col("words") - F.col("first_word")))
    total = measured.agg(F.sum(F.ceil(F.col("words") / capacity))).first()[0] or 0
    groups = max(1, -(-total // GROUP_PIECES))
    # Pieces of one text are spread too: each group sees a long text's pieces as one source.
    unit = F.pmod(F.xxhash64("doc_id", "first_word"), F.lit(groups)).alias("unit")
    return pieces.select("doc_id", "first_word", "n_words", "source", "cluster", unit).groupBy("unit").applyInArrow(
        _pack(capacity), "doc_id long, first_word long, n_words long, bin string, offset long"
    )
