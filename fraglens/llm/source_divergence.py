"""How the vocabularies of a language's sources differ from each other and from the language.

For every (language, source) group and every language as a whole, each kept term has a
smoothed frequency in billionths, ``p = 1 + floor(10^9 (count + 2) / (N + 2 V))``: N is the
group's number of kept words and V the language's number of kept terms, those in at least
``LEAST_TEXTS`` of its texts. Two frequencies differ by ``floor((p - q)^2 / (p + q))``, and
two sources by the sum of that over all kept terms. All of it is integer arithmetic.

The sums over pairs of sources are a sparse matrix product, accumulated row by row:

* terms are dealt into blocks, and a task holds one block of one language as an index from
  each term to the sources that have it, with their frequencies;
* each source in turn scatters its terms through the index into one dense array with an
  entry per peer. No pair of postings leaves that loop: a block gives one number for each
  pair of sources, to be added to those of the other blocks;
* a term that a source lacks has a frequency too, its zero baseline. Sums start with all
  terms at the baselines of both sources, are corrected for the terms of either one, and
  corrected again for the terms that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import portions, utf8

LEAST_TEXTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Frequencies held by one task.
BLOCK_POSTINGS = 1_000_000

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group of a batch, and in how many of its texts it occurs."""
    for batch in portions(batches):
        data, bounds = utf8(batch["text"])
        inside = _LETTERS[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        opens[heads] = inside[heads]
        starts = np.flatnonzero(opens)
        # The letters of all words side by side, each word ending where the next one starts.
        before = np.concatenate(([0], np.cumsum(inside)))
        offsets = np.append(before[starts], before[-1]).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data[inside]]))
        coded = words.dictionary_encode()
        size = max(1, len(coded.dictionary))
        groups = list(zip(*(pc.fill_null(batch[c], "").to_pylist() for c in ("lang", "source"))))
        place = {name: k for k, name in enumerate(dict.fromkeys(groups))}
        owner = np.array([place[g] for g in groups])
        text = np.searchsorted(bounds, starts, "right") - 1
        in_text, n = np.unique(text * size + coded.indices.to_numpy(), return_counts=True)
        key = owner[in_text // size] * size + in_text % size
        found, back, texts = np.unique(key, return_inverse=True, return_counts=True)
        langs, sources = zip(*place)
        at = pa.array(found // size)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(langs, pa.string()).take(at),
                pa.array(sources, pa.string()).take(at),
                coded.dictionary.take(pa.array(found % size)).cast(pa.string()),
                pa.array(np.bincount(back, n, len(found)).astype(np.int64)),
                pa.array(texts),
            ],
            ["lang", "source", "term", "n", "texts"],
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n``, and ``texts`` that hold the term.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z in lower case.
    """
    found = docs.select("lang", "source", "text").mapInArrow(_terms, "lang string, source string, term string, n long, texts long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _frequency(count: str, words: str) -> Column:
    """Smoothed frequency in billionths; the product can exceed 64 bits."""
    return F.expr(f"1 + (({count} + 2) * {SCALE}BD) div ({words} + 2 * kept_terms)")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two frequencies differ; 64 bits hold the square, as neither exceeds 10^9 + 1."""
    return (p - q) ** 2 // (p + q)


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences between sources over one block of terms: each source's row of the sum.

    Rows with a term are frequencies; the others list all sources with their baselines. What
    two sources have in common is counted in the row of the first one, so that the rows of
    both add up to their difference.
    """
    table = pa.Table.from_batches(batches)
    listed = pc.is_null(table["term"])
    peers, postings = table.filter(listed).sort_by("source"), table.filter(pc.invert(listed))
    names, zero = peers["source"].combine_chunks(), peers["p"].to_numpy()
    source = pc.index_in(postings["source"], names).to_numpy().astype(np.int64)
    coded = postings["term"].combine_chunks().dictionary_encode()
    term, terms = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    # The index: for each term, the sources that have it in ascending order.
    order = np.lexsort((source, term))
    source, term, p = source[order], term[order], postings["p"].to_numpy()[order]
    ends = np.searchsorted(term, np.arange(terms), "right")
    rows = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[rows], np.arange(len(zero) + 1))
    for i in range(len(zero)):
        own = rows[bounds[i] : bounds[i + 1]]
        apart = difference(zero[i], zero)
        row = np.where(np.arange(len(zero)) > i, terms * apart, 0)
        # Own terms against the baselines of all peers; equal frequencies count together.
        for value, times in zip(*np.unique(p[own], return_counts=True)):
            row += times * (difference(value, zero) - apart)
        # Own terms against the later sources that have them as well.
        n = ends[term[own]] - own - 1
        at = np.arange(n.sum()) + np.repeat(own + 1 - np.cumsum(n) + n, n)
        x, y, j = np.repeat(p[own], n), p[at], source[at]
        np.add.at(row, j, difference(x, y) - difference(x, zero[j]) - difference(zero[i], y) + apart[j])
        others = np.flatnonzero(np.arange(len(zero)) != i)
        yield pa.RecordBatch.from_arrays(
            [peers["lang"].combine_chunks().take(pa.array(others)), names.take(pa.array(np.full(len(others), i))), names.take(pa.array(others)), pa.array(row[others])],
            ["lang", "source", "item", "value"],
        )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Differences between the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language as ``item``, most different first.
    Part ``term`` has the ``TOP_TERMS`` terms that the source uses more than its language does.
    Ties are ordered by ``item``. Null texts, languages and sources count as empty; a language
    without kept terms has differences of zero, and one with a single source no pairs. Repeated
    rows count each time, texts count whole, other columns are ignored, and an empty table
    gives an empty table.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("texts").alias("texts")).where(f"texts >= {LEAST_TEXTS}")
    kept = stored(counts.drop("texts").join(terms.drop("texts"), ["lang", "term"]), "kept-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("total").alias("lang_words"))
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = stored(named.join(words, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0), "source-groups")

    used = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _frequency("n", "words").alias("p"), _frequency("total", "lang_words").alias("q")
    )
    above = used.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    blocks = max(1, -(-kept.count() // BLOCK_POSTINGS))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    # A language without kept terms has no frequencies, and nothing to divide by.
    baselines = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("kept_terms") > 0, _frequency("0", "words")).otherwise(1).alias("p"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    rows = used.select("lang", "source", "term", "p", block.alias("block")).unionByName(baselines)
    sums = rows.groupBy("lang", "block").applyInArrow(_accumulate, "lang string, source string, item string, value long")
    both = sums.groupBy("lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")).agg(F.sum("value").alias("value"))
    ways = F.inline(F.expr("array(struct(a as source, b as item), struct(b as source, a as item))"))
    return _ranked(both.select("lang", "value", ways), "pair").unionByName(_ranked(above, "term").where(f"rank <= {TOP_TERMS}"))
