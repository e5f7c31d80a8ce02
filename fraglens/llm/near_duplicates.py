"""Groups of near-duplicate texts, found by MinHash with tensored banding.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is a set of texts connected by links.

1. Every text gets two collections of ``SUBKEYS`` sub-keys, each of ``ROWS``
   MinHash values. The table keys are all pairs of a sub-key of the first and one of
   the second collection: 144 keys from 48 hash functions, where plain banding of the
   same width would compute 576. A pair at the threshold shares a key with
   probability 0.9999.
2. Texts with equal shingle sets form a class first, and only its smallest id goes on.
3. Texts that share a key are tied to the key's smallest id, its hub. Ties whose
   signatures are far apart are cut, as many texts may share a key only through a common
   passage. Where a hub loses a tie, all its texts are searched for similar signatures
   among themselves. What stays connected is a neighbourhood, which so contains every
   pair that shares a key and has similar signatures.
4. Links are decided on full shingle sets inside each neighbourhood, searching breadth
   first through the texts not reached yet. Large neighbourhoods are cut into blocks,
   and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import FOLDED, mix, portions, shingle_sets, slices, split_words
from fraglens.operators.graph import connected_components

SHINGLE = 5
PERCENT = 75
SUBKEYS = 12
ROWS = 2
#: Signature agreement below which two texts are no neighbours; links start at 0.75.
NEIGHBOUR = 0.4
#: Shingles compared in one task, and table keys gathered in one task.
TASK_SHINGLES = 1_000_000
TASK_KEYS = 250_000

_HASHES = 2 * SUBKEYS * ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        words = split_words(batch["text"], FOLDED)
        values, bounds = shingle_sets(words, SHINGLE)
        n = len(bounds) - 1
        sizes = np.diff(bounds)
        one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        least = np.zeros((n, _HASHES), np.uint32)
        for lo, hi in slices(bounds, 1 << 16):
            part = values[bounds[lo] : bounds[hi]]
            full = np.flatnonzero(sizes[lo:hi]) + lo
            if not len(full):
                continue
            heads = bounds[full] - bounds[lo]
            one[full] = np.add.reduceat(part, heads)
            two[full] = np.add.reduceat(mix(part + np.uint64(1)), heads)
            for k, factor in enumerate(_FACTORS):
                least[full, k] = np.minimum.reduceat(((part * factor) >> np.uint64(32)).astype(np.uint32), heads)
        signature = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * _HASHES), n, [None, pa.py_buffer(least.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), signature.cast(pa.binary())],
            ["doc_id", "n_shingles", "one", "two", "signature"],
        )


def sketches(docs: DataFrame) -> DataFrame:
    """Per text: number of distinct shingles, a 128-bit digest of their set, and the MinHash signature."""
    return docs.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, n_shingles long, one long, two long, signature binary"
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _HASHES)


def _table_keys(signatures: np.ndarray) -> np.ndarray:
    """All pairs of a sub-key of the first and one of the second collection, one row per text."""
    sub = np.zeros((len(signatures), 2 * SUBKEYS), np.uint64)
    for r in range(ROWS):
        sub = mix(sub + signatures[:, r :: ROWS].astype(np.uint64) + np.arange(1, 2 * SUBKEYS + 1, dtype=np.uint64))
    return mix(sub[:, :SUBKEYS, None] + mix(sub[:, None, SUBKEYS:])).reshape(len(signatures), -1)


def _packed_keys(buckets: int):
    """Table keys of each batch with the ids that hold them, sorted and packed by key range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2048) for b in batches for at in range(0, b.num_rows, 2048)):
            keys = _table_keys(_matrix(batch["signature"]))
            ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
            keys = keys.ravel()
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            cuts = np.searchsorted(keys, (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64))
            cuts = [0, *cuts.tolist(), len(keys)]
            rows = [(b, keys[lo:hi].tobytes(), ids[lo:hi].tobytes()) for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "ids"])

    return run


def _ties(table: pa.Table) -> pa.Table:
    """Every id that is not the smallest of a key it holds, tied to that one."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    hub = ids[new][np.cumsum(new) - 1]
    other = ids != hub
    u, v = np.unique(np.stack((ids[other], hub[other]), 1), axis=0).T
    return pa.table({"u": u, "v": v})


def _compare_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            agree = (_matrix(batch["a"]) == _matrix(batch["b"])).mean(1)
            yield pa.RecordBatch.from_arrays([batch["u"], batch["v"], pa.array(agree >= NEIGHBOUR)], ["u", "v", "near"])


def group_signatures(signatures: np.ndarray) -> np.ndarray:
    """For each signature the number of the first one it is connected to by similar signatures."""
    n = len(signatures)
    group = np.arange(n)
    left, rest = np.arange(n), np.ascontiguousarray(signatures.T)
    while len(left) > 1:
        root = int(left[0])
        queue, left, rest = [root], left[1:], rest[:, 1:]
        while queue and len(left):
            near = np.count_nonzero(rest == signatures[queue.pop()][:, None], axis=0) >= NEIGHBOUR * _HASHES
            if near.any():
                found = left[near]
                group[found] = root
                queue.extend(found.tolist())
                left, rest = left[~near], rest[:, ~near]
    return group


def _tie_similar(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    where = table["component"].to_numpy()
    order = np.lexsort((ids, where))
    ids, where, signatures = ids[order], where[order], _matrix(table["signature"])[order]
    edges = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1], [True])))
    roots = ids.copy()
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if hi - lo > 1:
            roots[lo:hi] = ids[lo + group_signatures(signatures[lo:hi])]
    tied = roots != ids
    return pa.table({"u": ids[tied], "v": roots[tied]})


def neighbourhoods(sketched: DataFrame) -> DataFrame:
    """Texts that share table keys and similar signatures, with ``component``, their neighbourhood."""
    rows = sketched.count()
    buckets = max(1, -(-rows * SUBKEYS**2 // TASK_KEYS))
    side = sketched.select("doc_id", "signature")
    packed = side.mapInArrow(_packed_keys(buckets), "bucket int, keys binary, ids binary")
    ties = packed.groupBy("bucket").applyInArrow(_ties, "u long, v long").distinct()
    compared = stored(
        ties.join(side.toDF("u", "a"), "u")
        .join(side.toDF("v", "b"), "v")
        .select("u", "v", "a", "b")
        .mapInArrow(_compare_ties, "u long, v long, near boolean"),
        "ties",
    )
    # A hub that is far from one of several texts does not tell which of them are similar.
    mixed = compared.groupBy("v").agg(F.count("*").alias("n"), F.every("near").alias("all_near")).where("n > 1 and not all_near")
    members = compared.join(mixed.select("v"), "v").select(F.col("u").alias("doc_id"), F.col("v").alias("component"), F.lit(_HASHES).alias("n_shingles"))
    similar = (
        _search_units(stored(members, "mixed-hubs"))
        .join(side, "doc_id")
        .groupBy("unit", "i", "j")
        .applyInArrow(_tie_similar, "u long, v long")
    )
    return connected_components(compared.where("near").select("u", "v").unionByName(similar))


def link_sets(values: np.ndarray, bounds: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first set in its group; sets are linked at ``percent`` similarity.

    Each set reached is compared with those not reached yet, all at once.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    codes = np.unique(values, return_inverse=True)[1]
    marks = np.zeros(int(codes.max()) + 1 if len(codes) else 1, np.int64)
    group = np.arange(n)
    left, rest, heads = np.arange(n), codes, bounds[:-1]
    while len(left) > 1:
        queue = [int(left[0])]
        keep = np.ones(len(left), bool)
        keep[0] = False
        root = queue[0]
        while queue:
            if not keep.all():
                rest = rest[np.repeat(keep, sizes[left])]
                left = left[keep]
                heads = np.cumsum(sizes[left]) - sizes[left]
            if not len(left):
                break
            one = queue.pop()
            own = codes[bounds[one] : bounds[one + 1]]
            marks[own] = 1
            both = np.add.reduceat(marks[rest], heads)
            marks[own] = 0
            linked = 100 * both >= percent * (sizes[left] + sizes[one] - both)
            found = left[linked]
            group[found] = root
            queue.extend(found.tolist())
            keep = ~linked
    return group


def _link_texts(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    where = table["component"].to_numpy()
    order = np.lexsort((ids, where))
    ids, where = ids[order], where[order]
    values, bounds = shingle_sets(split_words(table["text"].take(pa.array(order)), FOLDED), SHINGLE)
    edges = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1], [True])))
    roots = ids.copy()
    for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if hi - lo > 1:
            own = slice(bounds[lo], bounds[hi])
            roots[lo:hi] = ids[lo + link_sets(values[own], bounds[lo : hi + 1] - bounds[lo])]
    return pa.table({"u": ids, "v": roots})


def _search_units(members: DataFrame) -> DataFrame:
    """Give each text the tasks that search it: (unit, i, j), with small components sharing a unit.

    ``n_shingles`` is the number of values by which a text is compared.
    """
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    total = sizes.agg(F.sum("weight")).first()[0] or 0
    units = max(1, -(-2 * total // TASK_SHINGLES))
    half = TASK_SHINGLES // 2
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))
    pairs = F.transform(every, lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    return (
        members.join(sizes, "component")
        .withColumn("blocks", F.when(F.col("weight") > TASK_SHINGLES, F.ceil(F.col("weight") / half)).otherwise(1))
        .select(
            "doc_id",
            "component",
            F.when(F.col("blocks") > 1, -1 - F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(units))).alias("unit"),
            F.inline(pairs),
        )
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs`` (``doc_id``, ``text``): its shingle count and its group.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept`` marks that text.
    Words are runs of non-blank characters with A-Z in lower case. A text of fewer than
    five words has its whole sequence as one shingle; a null, empty or blank text has no
    shingle and is linked with nothing. Other columns of ``docs`` are ignored; an empty
    table gives an empty table.
    """
    sketched = stored(sketches(docs), "sketches")
    same = F.col("n_shingles"), F.col("one"), F.col("two")
    classes = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(sketched.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi"), "classes")
    around = neighbourhoods(firsts)
    members = around.withColumnRenamed("node", "doc_id").join(firsts.select("doc_id", "n_shingles"), "doc_id")
    links = (
        docs.select("doc_id", "text")
        .join(_search_units(members), "doc_id")
        .groupBy("unit", "i", "j")
        .applyInArrow(_link_texts, "u long, v long")
    )
    groups = connected_components(links).toDF("first_id", "group_id")
    named = classes.join(groups, "first_id", "left").select(*same, F.coalesce("group_id", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.join(named, ["n_shingles", "one", "two"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each group of near duplicates, all columns unchanged."""
    extra = near_duplicates(docs).where("not kept").select(F.col("doc_id"))
    return docs.join(stored(extra, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
