"""Katz backoff language model over words.

A text is its words and an end token, and each token is predicted from up to ``order`` - 1
tokens before it, one end token standing before the text. Sequences seen in training keep
their Good-Turing discounted share of what follows their history; what the discounts free
goes to all other tokens in proportion to their probability after the history without its
first token, and so on down to unigrams. The probabilities after any history sum to one.
The unigrams add half a count to every word and to one unseen word.

Counts live in a table partitioned by length and hash range, never in one place and none
left out. Documents are packed into compressed chunks of a few MB. A chunk asks the ranges for the
counts of its distinct sequences, each once however often it occurs, then scores its texts.
Longer sequences are asked for one length after another, so that only those of one length
are on disk at a time.
Only texts that the model did not learn from can hold unseen sequences; for these, the
ranges add up what the seen successors of a history leave over and return its backoff weight.
What is added up are counts less discounts. They take few different values and compress
well, which probabilities do not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.repeats import CHUNK_BYTES, TASK_WORDS, ranges
from fraglens.llm.tables import stored
from fraglens.llm.words import FOLDED, mix, portions, split_words

#: Good-Turing estimates replace counts up to this one.
DISCOUNTED = 5

#: The end token; it also stands before every text.
_END = np.uint64(0x0A)
_ODD = np.uint64(0x9E3779B97F4A7C15)

_ASKED = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("totals", pa.list_(pa.int64()))])
_ASKED_SQL = "bucket long, chunk long, keys binary, counts binary, totals array<long>"
_SCORED = pa.schema(
    [("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("freed", pa.binary()), ("shorter", pa.binary())]
    + [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)
_SCORED_SQL = "chunk long, bucket long, keys binary, freed binary, shorter binary, doc_id long, n_tokens long, n_known long, base_score double, score double"
_WEIGHTS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("weights", pa.binary())])

_ZSTD = pa.Codec("zstd")


class Grams(NamedTuple):
    """The distinct token sequences of one length in a chunk.

    ``at`` gives for every token the place in ``keys`` of the sequence that ends there, and
    ``whole`` the tokens with enough others before them to end one.
    """

    keys: np.ndarray
    at: np.ndarray
    whole: np.ndarray


def _grams(table: pa.Table, order: int, least: int = 1) -> tuple[list[Grams], np.ndarray]:
    """Sequences of ``least`` to ``order`` tokens, and the bounds of each text's tokens."""
    words = split_words(table["text"], FOLDED)
    text = np.repeat(np.arange(table.num_rows), np.diff(words.bounds))
    tokens = np.full(len(text) + table.num_rows, _END)
    tokens[np.arange(len(text)) + text] = words.hashes
    bounds = words.bounds + np.arange(table.num_rows + 1)
    inside = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    found, hashes = [], tokens
    for length in range(1, order + 1):
        if length > 1:
            hashes = mix(np.concatenate(([_END], hashes[:-1])) * _ODD + tokens)
        if length < least:
            continue
        whole = np.flatnonzero(inside >= length - 2)
        keys, place = np.unique(hashes[whole], return_inverse=True)
        at = np.zeros(len(tokens), np.int64)
        at[whole] = place
        found.append(Grams(keys, at, whole))
    return found, bounds


def _pack(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of about ``size`` bytes of text become one compressed value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, size=size):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as out:
                out.write_batch(part)
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["docs"])

    return run


def _unpack(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lower ``width`` bytes of 64-bit values, all first bytes first, compressed after their size."""
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(planes).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def _values(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(_ZSTD.decompress(packed[8:], int.from_bytes(packed[:8], "little")), np.uint8)
    whole = np.zeros((len(planes) // width, 8), np.uint8)
    whole[:, :width] = planes.reshape(width, -1).T
    return whole.view(np.uint64)[:, 0]


def _coded(values: np.ndarray) -> bytes:
    """Numbers of few different values: these, and the place of each number among them."""
    different, place = np.unique(values, return_inverse=True)
    return len(different).to_bytes(8, "little") + different.tobytes() + _planes(place, 4)


def _decoded(packed: bytes) -> np.ndarray:
    end = 8 + 8 * int.from_bytes(packed[:8], "little")
    return np.frombuffer(packed[8:end], np.float64)[_values(packed[end:], 4)]


def _short(keys: np.ndarray, bits: int) -> bytes:
    """Steps between the sorted keys of one hash range, of which the 48 bits after the first ``bits`` are kept."""
    return _planes(np.diff((keys << np.uint64(bits)) >> np.uint64(16), prepend=np.uint64(0)), 6)


def _long(steps: bytes) -> np.ndarray:
    return np.cumsum(_values(steps, 6))


def _ask(bits: int, order: int, least: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What chunks ask about their sequences of ``least`` to ``most`` tokens."""

    def asked(chunk: int, table: pa.Table) -> pa.RecordBatch:
        grams, bounds = _grams(table, most, least)
        learnt = np.repeat(table["training"].to_numpy().astype(bool), np.diff(bounds))
        rows = []
        for level, (keys, at, whole) in enumerate(grams, least - 1):
            place, own = at[whole], learnt[whole]
            counts = 2 * np.bincount(place[own], minlength=len(keys)).astype(np.int64)
            if level < order - 1:
                # The lowest bit tells that a text outside the training set holds this history.
                counts += np.bincount(place[~own], minlength=len(keys)) > 0
            rows += [(order * b + level, _short(keys[lo:hi], bits), _planes(counts[lo:hi], 4)) for b, lo, hi in ranges(keys, bits)]
        buckets, keys, counts = zip(*rows) if rows else ([], [], [])
        return pa.record_batch([buckets, [chunk] * len(rows), keys, counts, [None] * len(rows)], schema=_ASKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, docs in zip(batch["chunk"].to_pylist(), batch["docs"]):
                yield asked(chunk, _unpack(docs))

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Corpus-wide count of everything asked of one range; the first row also has the range's totals.

    Below the count are two bits. The upper one tells that the sequence's backoff weight is
    needed. The lower one is set in one answer for each sequence: that chunk adds it to the
    weight of its history.
    """
    asked = [_long(keys) for keys in table["keys"].to_pylist()]
    _, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    sent = np.concatenate([_values(counts, 4) for counts in table["counts"].to_pylist()]).astype(np.int64)
    counts = np.bincount(place, sent >> 1).astype(np.int64)
    needed = np.bincount(place, sent & 1) > 0
    marked = (4 * counts + 2 * needed)[place]
    marked[first] += 1
    replies = np.split(marked, np.cumsum([len(k) for k in asked])[:-1])
    often = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1]
    totals = [int(counts.sum()), int((counts > 0).sum()), *often.tolist()]
    return pa.table([table["bucket"], table["chunk"], pa.nulls(len(asked), pa.binary()), [_planes(r, 8) for r in replies], [totals, *[None] * (len(asked) - 1)]], schema=_ASKED)


def discounts(often: list[int]) -> np.ndarray:
    """Share that sequences seen 0, 1, 2, ... times keep, given how many were seen 1, 2, ... times.

    Where the estimate is not between 0 and 1, half a count is taken off.
    """
    seen = [0, *often]
    keep = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / max(seen[1], 1)
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * seen[r + 1] / (r * seen[r]) - common) / (1 - common) if seen[r] and common != 1 else 0
        keep[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return keep


def _score(bits: int, unit: float, keeps: list[np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a chunk's texts without backoff weights, and letters to the ranges of these.

    ``keeps`` has the discounts of each length from two on. A text's ``keys`` are the places
    of the weights that its score still lacks, among all that its chunk asks for.
    """
    order = len(keeps) + 1

    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, table = packed["chunk"][0].as_py(), _unpack(packed["docs"][0])
        replies = dict(zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist()))
        grams, bounds = _grams(table, order)
        marked = [np.concatenate([np.zeros(0, np.uint64), *(_values(replies[order * b + level], 8) for b, _, _ in ranges(g.keys, bits))]).astype(np.int64) for level, g in enumerate(grams)]
        words, word, _ = grams[0]
        count = marked[0] >> 2
        single = np.log10((count + 0.5) / unit)[word]
        logs = single.copy()
        start = np.searchsorted(words, _END)
        # Counts less discounts of the sequences one token shorter, and what these are shares of.
        below, whole_below = count + 0.5, np.full(len(word), unit)
        lacking, letters, asked = [], [], 0
        for level, (history, (keys, at, whole), marks, upper, keep) in enumerate(zip(grams, grams[1:], marked[1:], marked, keeps)):
            first = np.empty(len(keys), np.int64)
            first[at[whole]] = whole
            before = np.concatenate(([start], history.at[:-1]))
            if history is grams[0]:
                before[bounds[:-1]] = start
            left, together = before[first], marks >> 2
            # Half a count of every history is always left to unseen successors.
            seen = (upper >> 2)[before] + 0.5
            kept = together * keep[np.minimum(together, DISCOUNTED + 1)]
            known = together > 0
            hit = whole[known[at[whole]]]
            logs[hit] = np.log10(kept[at[hit]] / seen[hit])
            lost = whole[~known[at[whole]] & (seen[whole] > 0.5)]
            logs[lost] += np.log10(whole_below[lost] / seen[lost])
            wanted, one, place = np.unique(before[lost], return_index=True, return_inverse=True)
            lacking.append((lost, place + asked))
            asked += len(wanted)
            adds = (marks & 1 > 0) & known & (upper[left] & 2 > 0)
            owner = np.unique(left[adds])
            # Without its first token, a sequence ends at the same place, one length lower.
            total = lambda values: np.bincount(left[adds], values, len(history.keys))[owner]
            freed, shorter = total((together - kept)[adds]), total(below[history.at[first[adds]]])
            sent = history.keys[owner]
            letters += [((level << bits) + b, _short(sent[lo:hi], bits), _coded(freed[lo:hi]), _coded(shorter[lo:hi])) for b, lo, hi in ranges(sent, bits)]
            sent, shorter = history.keys[wanted], whole_below[lost[one]]
            letters += [((level << bits) + b, _short(sent[lo:hi], bits), None, _coded(shorter[lo:hi])) for b, lo, hi in ranges(sent, bits)]
            below, whole_below = kept, seen

        token, place = (np.concatenate(parts) for parts in zip(*lacking))
        place = place[np.argsort(token, kind="stable")].astype(np.uint32)
        cuts = np.searchsorted(np.sort(token), bounds)
        sums = lambda values: np.add.reduceat(values, bounds[:-1])
        none = [None] * table.num_rows
        texts = [[chunk] * table.num_rows, none, [place[lo:hi].tobytes() for lo, hi in zip(cuts[:-1], cuts[1:])], none, none]
        texts += [table["doc_id"], np.diff(bounds), sums((count > 0)[word].astype(np.int64)), sums(single), sums(logs)]
        found = pa.table(texts, schema=_SCORED)
        if not letters:
            return found
        none = [None] * len(letters)
        return pa.concat_tables([found, pa.table([[chunk] * len(letters), *zip(*letters), *[none] * 5], schema=_SCORED)])

    return run


def _weigh(table: pa.Table) -> pa.Table:
    """Log10 backoff weights of the histories asked for, from what all chunks know of their successors.

    A weight is the count that discounts free after the history, over what the seen
    successors leave of the count after the shorter history. The chunk that asks turns
    both into shares.
    """
    asks = table.filter(pc.is_null(table["freed"]))
    if not asks.num_rows:
        return _WEIGHTS.empty_table()
    given = table.filter(pc.is_valid(table["freed"]))
    keys, place = np.unique(np.concatenate([_long(k) for k in given["keys"].to_pylist()]), return_inverse=True)
    freed, shorter = (np.bincount(place, np.concatenate([_decoded(part) for part in given[name].to_pylist()])) for name in ("freed", "shorter"))
    weights = []
    for asked, whole in zip(asks["keys"].to_pylist(), asks["shorter"].to_pylist()):
        at = np.searchsorted(keys, _long(asked))
        rest = _decoded(whole) - shorter[at]
        weights.append(np.log10((freed[at] + 0.5) / np.maximum(rest, 0.5)).tobytes())
    return pa.table([asks["chunk"], asks["bucket"], weights], schema=_WEIGHTS)


def _finish(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Add the backoff weights that the scores of a chunk's texts lack."""
    values = np.frombuffer(b"".join(weights.sort_by("bucket")["weights"].to_pylist()), np.float64)
    more = [values[np.frombuffer(k, np.uint32)].sum() if k else 0.0 for k in texts["keys"].to_pylist()]
    score = pc.add(texts["score"], pa.array(more, pa.float64()))
    return texts.select(["doc_id", "n_tokens", "n_known", "base_score"]).append_column("score", score)


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``training``).

    Learns sequences of up to ``order`` tokens (two at least) from the rows where
    ``training`` is true. Tokens are runs of non-blank
    characters, A-Z in lower case, and an end token; null and empty texts have only that.
    Returns one row per row: ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (unigrams alone) and ``score`` (Katz). Without training texts both are 0.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(max(1, size / 6 / TASK_WORDS)))))
    packed = docs.mapInArrow(_pack(CHUNK_BYTES), "docs binary").select(F.monotonically_increasing_id().alias("chunk"), "docs")
    packed = stored(packed, "packed-texts")
    lengths = [(1, 2), *((n, n) for n in range(3, order + 1))]
    asked = [packed.mapInArrow(_ask(bits, order, *some), _ASKED_SQL) for some in lengths]
    counts = reduce(DataFrame.unionAll, [stored(a.groupBy("bucket").applyInArrow(_answer, _ASKED_SQL), "ngram-counts") for a in asked])
    sums = [F.sum(F.col("totals")[k]) for k in range(DISCOUNTED + 3)]
    totals = {level: found for level, *found in counts.groupBy(F.col("bucket") % order).agg(*sums).collect()}
    tokens, distinct = totals.get(0, (0, 0))[:2]
    keeps = [discounts(totals.get(level, [0] * (DISCOUNTED + 3))[2:]) for level in range(1, order)]
    answers = counts.select("bucket", "chunk", "counts").groupBy("chunk")
    scored = stored(packed.groupBy("chunk").cogroup(answers).applyInArrow(_score(bits, tokens + 0.5 * (distinct + 1), keeps), _SCORED_SQL), "text-scores")
    letters = scored.where("bucket is not null").select("bucket", "chunk", "keys", "freed", "shorter")
    weights = letters.groupBy("bucket").applyInArrow(_weigh, "chunk long, bucket long, weights binary")
    texts = scored.where("bucket is null").drop("bucket", "freed", "shorter")
    found = texts.groupBy("chunk").cogroup(weights.groupBy("chunk")).applyInArrow(_finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
