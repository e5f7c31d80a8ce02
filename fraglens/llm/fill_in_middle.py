"""Texts rearranged for fill-in-the-middle training, assembled by a secondary sort.

A text is cut at two pseudo-random places into prefix, middle and suffix, and written in
one of three forms:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it is, for a share of all texts and for those that are empty or
  hold one of the markers themselves.

``arranged`` emits each text in pieces of a few thousand characters, keyed by its row and
their place in the output. One shuffle brings the pieces of a row together in output
order, so that whoever reads them in turn needs no more memory than a piece, however long
the text. ``restored`` reads them in this way: it feeds the pieces to a running digest of
the output, strips the markers, and has the pieces sorted back into the order of the
text, within the same partitions and without a second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Percentages: texts left as they are, and rearranged texts that start with the suffix.
PLAIN = 10
SUFFIX_FIRST = 20
SEED = 1
#: Characters of a piece, and rows of a batch.
PIECE = 4096
BATCH = 2048

#: Order of the parts in a text; ``DIGEST`` marks the row that closes a text and carries its output's digest.
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
DIGEST = 3

_PIECES = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("form", pa.string()), ("at", pa.int64()), ("piece", pa.string())])
_PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("form", pa.string()), ("part", pa.int32()), ("at", pa.int64()), ("piece", pa.string())])
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output_sha256", pa.string()),
        ("restored_sha256", pa.string()),
    ]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in Arrow batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrangement(doc_id: int | None, text: str, seed: int = SEED) -> tuple[str, list[tuple[str, int, int]]]:
    """Form of a text, and its parts in output order: (marker, start, end)."""
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not n or plain % 100 >= 100 - PLAIN or any(m in text for m in MARKERS):
        return "plain", [("", 0, n)]
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, n)
    return ("spm", [suffix, prefix, middle]) if order % 100 < SUFFIX_FIRST else ("psm", [prefix, suffix, middle])


def _cut(seed: int):
    """Pieces of each text; the first piece of a part starts with the part's marker."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row, doc_id, text in _rows(batches):
            text = text or ""
            form, parts = arrangement(doc_id, text, seed)
            at = 0
            for marker, start, end in parts:
                for k in range(start, max(end, start + 1), PIECE):
                    yield row, doc_id, form, at, (marker if k == start else "") + text[k : min(k + PIECE, end)]
                    at += 1

    return lambda batches: _batched(pieces(batches), _PIECES)


def arranged(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The output of every text of ``docs`` in pieces: ``row``, ``doc_id``, ``form``, ``at``, ``piece``.

    All pieces of a row are in one partition, in output order; joined they are the output.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(_cut(seed), _ddl(_PIECES)).repartition("row").sortWithinPartitions("row", "at")


def _taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces without markers and with the part they belong to, and the digest of each output."""

    def pieces() -> Iterator[tuple]:
        for (row, doc_id, form), own in groupby(_rows(batches), itemgetter(0, 1, 2)):
            digest, part = sha256(), 0
            for *_, at, piece in own:
                digest.update(piece.encode())
                if form != "plain" and piece[:3] in PARTS:
                    part, piece = PARTS[piece[:3]], piece[3:]
                yield row, doc_id, form, part, at, piece
            yield row, doc_id, form, DIGEST, 0, digest.hexdigest()

    return _batched(pieces(), _PARTS)


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and lengths of each text from its pieces in the order of the text."""

    def texts() -> Iterator[tuple]:
        for (_, doc_id, form), own in groupby(_rows(batches), itemgetter(0, 1, 2)):
            digest, sizes, output = sha256(), [0, 0, 0], None
            for *_, part, _, piece in own:
                if part == DIGEST:
                    output = piece
                else:
                    digest.update(piece.encode())
                    sizes[part] += len(piece)
            cuts = (None, None) if form == "plain" else (sizes[0], sizes[1])
            yield doc_id, sum(sizes), form, *cuts, output, digest.hexdigest()

    return _batched(texts(), _RESULT)


def restored(pieces: DataFrame) -> DataFrame:
    """Every text rebuilt from its output (as ``arranged`` gives it) and form alone.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars`` and ``middle_chars``
    (null for plain texts), and the SHA-256 digests of the output and of the rebuilt text.
    """
    parts = pieces.mapInArrow(_taken_apart, _ddl(_PARTS)).sortWithinPartitions("row", "part", "at")
    return parts.mapInArrow(_put_together, _ddl(_RESULT))


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rearranged texts themselves: ``doc_id``, ``form`` and ``output``.

    The places, and the choice of form, follow from ``seed`` and ``doc_id`` alone. A null
    text counts as empty and stays plain. Repeated rows each give a row, other columns are
    ignored, and an empty table gives an empty table. Texts are held whole only here;
    ``arranged`` gives them in pieces.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, doc_id, form), own in groupby(_rows(batches), itemgetter(0, 1, 2)):
            yield doc_id, form, "".join(piece for *_, piece in own)

    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("output", pa.string())])
    return arranged(docs, seed).mapInArrow(lambda batches: _batched(texts(batches), schema), _ddl(schema))
