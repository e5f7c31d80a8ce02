"""Benchmark text inside training documents, found with a generalised suffix automaton.

The automaton accepts every word sequence that occurs in a benchmark item. Document
words are streamed through it, which gives at each word the longest sequence ending
there that some item contains. Where that length reaches a window (ten words, or a
whole item that is shorter), the window's words are hit.

Items are dealt into blocks of bounded size, each with an automaton built in a task of
its own, so a benchmark of any size is matched block by block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import PLAIN, portions, split_words

WINDOW = 10
#: Bytes of benchmark text in one automaton.
BLOCK_BYTES = 1 << 20


class SuffixAutomaton:
    """All word sequences of a set of items, with the items that contain each window."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int) -> None:
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        states = range(len(self.link))
        order = sorted(states, key=self.length.__getitem__)
        # The state of the window that ends here, for states whose sequences are long enough.
        self.top = [-1] * len(self.link)
        for s in order[1:]:
            up = self.link[s]
            if self.length[s] >= window:
                self.top[s] = s if self.length[up] < window else self.top[up]
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            for state, matched in self.walk(words):
                if matched >= window:
                    self.owners.setdefault(self.top[state], set()).add(name)
            if 0 < len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole.setdefault(state, (len(words), set()))[1].add(name)
        # Nearest state upwards, itself included, that is the end of a whole short item.
        self.short = [-1] * len(self.link)
        for s in order[1:]:
            self.short[s] = s if s in self.whole else self.short[self.link[s]]
        self.least = min([window, *(n for n, _ in self.whole.values())])

    def _extend(self, last: int, word: int) -> int:
        step, link, length = self.step, self.link, self.length
        if word in step[last]:
            to = step[last][word]
            return to if length[to] == length[last] + 1 else self._split(last, word, to)
        new = len(link)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last >= 0:
            to = step[last][word]
            link[new] = to if length[to] == length[last] + 1 else self._split(last, word, to)
        return new

    def _split(self, last: int, word: int, to: int) -> int:
        copy = len(self.link)
        self.step.append(dict(self.step[to]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[to])
        self.link[to] = copy
        while last >= 0 and self.step[last].get(word) == to:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """At each word, the state and the longest sequence ending there that an item contains."""
        step, link, length = self.step, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            if word in step[state]:
                state = step[state][word]
                matched += 1
            yield state, matched

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Windows found in ``words`` as (first, end) positions, and the items they come from."""
        spans, names = [], set()
        for end, (state, matched) in enumerate(self.walk(words), 1):
            if matched >= self.window:
                spans.append((end - self.window, end))
                names |= self.owners[self.top[state]]
            state = self.short[state]
            while state > 0:
                size, whole = self.whole[state]
                if size <= matched:
                    spans.append((end - size, end))
                    names |= whole
                state = self.short[self.link[state]]
        return spans, names


def _build(window: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        words = split_words(table["text"], PLAIN)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        cuts = words.bounds.tolist()
        codes = codes.tolist()
        items = [(name or "", codes[lo:hi]) for name, lo, hi in zip(table["item_id"].to_pylist(), cuts[:-1], cuts[1:])]
        pairs = sorted({a * len(vocabulary) + b for _, w in items for a, b in zip(w, w[1:])})
        found = pickle.dumps((vocabulary, np.array(pairs, np.int64), SuffixAutomaton(items, window)))
        return pa.table({"automaton": [found]})

    return run


def _runs(hashes: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray, pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word codes, and the longest stretches whose neighbouring words also meet in some item.

    No item sequence crosses the ends of a stretch; stretches under ``least`` words are left out.
    """
    codes = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[codes] == hashes
    joined = known[:-1] & known[1:]
    joined[bounds[(bounds > 0) & (bounds < len(hashes))] - 1] = False
    at = np.flatnonzero(joined)
    keys = codes[at] * len(vocabulary) + codes[at + 1]
    joined[at] = pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] == keys if len(pairs) else False
    starts = np.flatnonzero(known & ~np.concatenate(([False], joined)))
    ends = np.flatnonzero(known & ~np.concatenate((joined, [False]))) + 1
    long = ends - starts >= least
    return codes, starts[long], ends[long]


_FOUND = "doc_id long, n_words long, spans array<struct<first:int,end:int>>, items array<string>"


def _scan(automaton: object, every: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans and items found in each text; texts without any are left out unless ``every``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pairs, machine = pickle.loads(automaton.value) if automaton else (np.zeros(0, np.uint64), None, None)
        for batch in portions(batches):
            words = split_words(batch["text"], PLAIN)
            spans: dict[int, list] = {}
            items: dict[int, set[str]] = {}
            if len(vocabulary) and len(words.hashes):
                codes, starts, ends = _runs(words.hashes, words.bounds, vocabulary, pairs, machine.least)
                owners = np.searchsorted(words.bounds, starts, "right") - 1
                for text, lo, hi in zip(owners.tolist(), starts.tolist(), ends.tolist()):
                    found, names = machine.match(codes[lo:hi].tolist())
                    if found:
                        at = lo - int(words.bounds[text])
                        spans.setdefault(text, []).extend((at + a, at + b) for a, b in found)
                        items.setdefault(text, set()).update(names)
            rows = range(batch.num_rows) if every else sorted(spans)
            sizes, ids = np.diff(words.bounds).tolist(), batch["doc_id"].to_pylist()
            out = [{"doc_id": ids[r], "n_words": sizes[r], "spans": [{"first": a, "end": b} for a, b in _merged(spans.get(r, ()))], "items": sorted(items.get(r, ()))} for r in rows]
            yield pa.RecordBatch.from_pylist(out, _SCHEMA)

    return run


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per text of ``docs``: ``n_words``, the word ``spans`` that occur in ``benchmark``, and the ``items``.

    Spans are disjoint and sorted; ``items`` holds the ``item_id`` values as sorted strings.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    if not blocks:
        return docs.mapInArrow(_scan(None, True), _FOUND)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    dealt = items.groupBy(F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"))
    automata = stored(dealt.applyInArrow(_build(window), "automaton binary"), "automata")
    # One automaton at a time passes through the driver; BLOCK_BYTES bounds its size.
    found = [
        docs.mapInArrow(_scan(spark.sparkContext.broadcast(bytes(row["automaton"])), k == 0), _FOUND)
        for k, row in enumerate(automata.toLocalIterator())
    ]
    if len(found) == 1:
        return found[0]
    merge = F.udf(lambda parts: _merged((s["first"], s["end"]) for part in parts for s in part), "array<struct<first:int,end:int>>")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), merge(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )


def benchmark_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much benchmark text each text of ``docs`` (``doc_id``, ``text``) contains.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
    A word is hit if it lies in a window of ``benchmark`` (``item_id``, ``text``): ``window``
    consecutive words of an item, or a whole item with fewer. Null, empty and wordless
    texts have no words on either side; with an empty benchmark nothing is hit. Repeated
    items count once by ``item_id``; other columns are ignored.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["first"]))
    return benchmark_spans(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _cut(text: str, spans: list) -> str:
    words = split_words(pa.array([text]), PLAIN)
    data, at, kept = text.encode(), 0, []
    for s in spans:
        kept.append(data[at : words.first[s["first"]]])
        at = int(words.last[s["end"] - 1])
    return b"".join([*kept, data[at:]]).decode()


#: Share of a text's words from which hits of short benchmark items count by themselves.
SHORT_SHARE = 0.5


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = 0.1) -> DataFrame:
    """``docs`` without benchmark text, columns unchanged.

    Texts with more than the share ``coverage`` of their words hit are dropped; from
    others the hit spans are cut. With ``coverage=0`` every text that is hit goes. Items
    shorter than ``window`` can be words that any text has: what they hit counts only in
    texts that hold a longer span too, or consist of such items by ``SHORT_SHARE`` or more.
    """
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + (s["end"] - s["first"]))
    spans = benchmark_spans(docs, benchmark, window).withColumn("share", F.try_divide(hit, "n_words"))
    telling = F.exists("spans", lambda s: s["end"] - s["first"] >= window) | (F.col("share") >= SHORT_SHARE)
    found = stored(spans.where(telling).select("doc_id", "spans", "share"), "benchmark-text")
    clean = docs.join(found, "doc_id", "left_anti").select(*docs.columns)
    if coverage <= 0:
        return clean
    cut = F.udf(_cut, "string")
    little = found.where(F.col("share") <= coverage).select("doc_id", F.col("spans").alias("_spans"))
    return clean.unionByName(docs.join(little, "doc_id").withColumn("text", cut("text", "_spans")).select(*docs.columns))
