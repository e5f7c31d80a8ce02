"""Exact duplicates through a cuckoo-filter index of live text digests.

The index is cut into shards by digest. Each shard has a cuckoo filter of four 16-bit
fingerprints a bucket, and the filter alone decides which texts are looked up: one that
misses is certainly new and is inserted. Hits are candidates, verified against the stored
SHA-256 digests; the few that hit by chance are inserted then. Before a delivery would
overfill a filter, the filter is rebuilt at a larger size from the stored digests, and an
index that outgrows its shards is cut into more. Texts can be taken out again, after which
they count as new.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.llm.tables import stored
from fraglens.llm.words import mix
from fraglens.sources.workspace import new_run_dir

#: Distinct texts a shard is planned for; an index with four times as many is cut again.
SHARD_TEXTS = 200_000

_SLOTS = 4
_KICKS = 400
#: Share of its slots that a filter may fill.
_LOAD = 0.85
_JUMP = [int(x) for x in mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1))]


class CuckooFilter:
    """Set of 64-bit keys with rare false hits, no false misses, and deletion.

    ``spare`` holds fingerprints that found no free slot, so that none is ever lost.
    """

    def __init__(self, slots: bytes, spare: bytes = b"") -> None:
        self.slots = array("H", slots)
        self.spare = array("Q", spare)
        self.mask = len(self.slots) // _SLOTS - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys."""
        buckets = 1 << max(4, int(keys / _LOAD / _SLOTS).bit_length())
        return cls(bytes(2 * _SLOTS * buckets))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = key & 0xFFFF or 1
        one = (key >> 16) & self.mask
        return mark, one, one ^ (_JUMP[mark] & self.mask)

    def _find(self, bucket: int, mark: int) -> int:
        at = bucket * _SLOTS
        for k in range(at, at + _SLOTS):
            if self.slots[k] == mark:
                return k
        return -1

    def __contains__(self, key: int) -> bool:
        mark, one, two = self._places(key)
        return self._find(one, mark) >= 0 or self._find(two, mark) >= 0 or (min(one, two) << 16 | mark) in self.spare

    def add(self, key: int) -> None:
        """Insert ``key`` once more."""
        mark, one, two = self._places(key)
        for turn in range(_KICKS):
            for bucket in (one, two):
                free = self._find(bucket, 0)
                if free >= 0:
                    self.slots[free] = mark
                    return
            at = two * _SLOTS + turn % _SLOTS
            mark, self.slots[at] = self.slots[at], mark
            one = two = two ^ (_JUMP[mark] & self.mask)
        self.spare.append(min(two, two ^ (_JUMP[mark] & self.mask)) << 16 | mark)

    def discard(self, key: int) -> None:
        """Delete one insertion of ``key``, which must have been inserted."""
        mark, one, two = self._places(key)
        for bucket in (one, two):
            at = self._find(bucket, mark)
            if at >= 0:
                self.slots[at] = 0
                return
        self.spare.remove(min(one, two) << 16 | mark)


_FILTERS = "shard int, slots binary, spare binary, held long"
_PROBED = f"digest binary, last_id long, copies long, hit boolean, {_FILTERS}"
_STATE = pa.schema([("shard", pa.int32()), ("slots", pa.binary()), ("spare", pa.binary()), ("held", pa.int64())])
_FOUND = pa.schema([("digest", pa.binary()), ("last_id", pa.int64()), ("copies", pa.int64()), ("hit", pa.bool_())])
_CONTENT = "digest binary, last_id long, copies long, call int"


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and SHA-256 ``digest`` of every text; null counts as empty."""
    return docs.select("doc_id", _digest(docs).alias("digest"))


def _digest(docs: DataFrame) -> Column:
    return F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within a batch, so that a text held by most rows costs one row a batch."""
    for batch in batches:
        merged = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("doc_id", "count", pc.CountOptions("all"))])
        merged = merged.select(["digest", "doc_id_max", "doc_id_count"]).rename_columns(["digest", "last_id", "copies"])
        yield from merged.combine_chunks().to_batches()


def _keys(digest: pa.ChunkedArray) -> list[int]:
    return [int.from_bytes(d[:8], "little") for d in digest.to_pylist()]


def _opened(old: pa.Table) -> tuple[CuckooFilter, int]:
    state = old.to_pylist()[0]
    return CuckooFilter(state["slots"], state["spare"]), state["held"]


def _saved(shard: int, held: CuckooFilter, count: int) -> pa.Table:
    return pa.table([[shard], [held.slots.tobytes()], [held.spare.tobytes()], [count]], schema=_STATE)


def _probe(old: pa.Table, new: pa.Table) -> pa.Table:
    """Ask a shard's filter for each new digest and insert those that miss; also returns the filter."""
    if not new.num_rows:
        return old
    live, count = _opened(old) if old.num_rows else (CuckooFilter.sized(new.num_rows), 0)
    hits = []
    for key in _keys(new["digest"]):
        hits.append(key in live)
        if not hits[-1]:
            live.add(key)
    rows = new.select(["digest", "last_id", "copies"]).append_column("hit", pa.array(hits, pa.bool_())).cast(_FOUND)
    state = _saved(new["shard"][0].as_py(), live, count + len(hits) - sum(hits))
    return pa.concat_tables([rows, state], promote_options="default")


def _change(change: int):
    """Insert digests into a shard's filter (1) or delete them from it (-1)."""

    def run(old: pa.Table, digests: pa.Table) -> pa.Table:
        if not digests.num_rows:
            return old
        live, count = _opened(old)
        for key in _keys(digests["digest"]):
            live.add(key) if change > 0 else live.discard(key)
        return _saved(old["shard"][0].as_py(), live, count + change * digests.num_rows)

    return run


def _rebuild(stored_digests: pa.Table) -> pa.Table:
    """A shard's filter from its stored digests, with room for ``coming`` more."""
    live = CuckooFilter.sized(2 * stored_digests.num_rows + stored_digests["coming"][0].as_py())
    for key in _keys(stored_digests["digest"]):
        live.add(key)
    return _saved(stored_digests["shard"][0].as_py(), live, stored_digests.num_rows)


class DigestIndex:
    """Live texts over several deliveries: ``insert`` finds and adds, ``delete`` takes out.

    ``filters`` has one row a shard. The content is a folder to which each call appends, for
    every text it touched, the largest ``doc_id`` that carried it and the number of its live
    copies (0 once deleted); a text's newest row counts. Both lie in the shared folder, so no
    call depends on the executors of an earlier one, and plans do not grow with the calls.
    """

    def __init__(self) -> None:
        self.shards = 0
        self.calls = 0
        self.filters: DataFrame | None = None
        self.folder: str | None = None

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int").alias("shard")

    def _live(self, digests: DataFrame | None = None) -> DataFrame:
        """``digest``, ``last_id`` and ``copies`` of the live texts, of all or of the given ones."""
        rows = self.filters.sparkSession.read.schema(_CONTENT).parquet(self.folder)
        if digests is not None:
            rows = rows.join(digests, "digest", "left_semi")
        newest = rows.groupBy("digest").agg(F.max(F.struct("call", "last_id", "copies")).alias("newest"))
        return newest.select("digest", "newest.last_id", "newest.copies").where("copies > 0")

    def _append(self, rows: DataFrame) -> None:
        rows.select("digest", "last_id", "copies", F.lit(self.calls).alias("call")).write.mode("append").parquet(self.folder)
        self.calls += 1

    def _make_room(self, merged: DataFrame) -> None:
        """Rebuild the filters that ``merged`` could overfill, or all in more shards, from stored digests."""
        spark = merged.sparkSession
        if self.filters is None:
            self.shards = max(1, -(-merged.count() // SHARD_TEXTS))
            self.filters, self.folder = spark.createDataFrame([], _FILTERS), new_run_dir(spark, "digest-content")
            return
        texts = merged.count() + (self.filters.agg(F.sum("held")).first()[0] or 0)
        recut = texts > 4 * SHARD_TEXTS * self.shards
        if recut:
            self.shards = -(-texts // SHARD_TEXTS)
        coming = merged.groupBy(self._shard()).agg(F.count("*").alias("coming"))
        if recut:
            sizes, kept = spark.range(self.shards).select(F.col("id").cast("int").alias("shard")).join(coming, "shard", "left"), None
        else:
            full = (F.col("held") + F.col("coming") > _LOAD / 2 * F.octet_length("slots")) | (F.octet_length("spare") > 0)
            sizes = stored(self.filters.join(coming, "shard").where(full).select("shard", "coming"), "full-filters")
            if sizes.isEmpty():
                return
            kept = self.filters.join(sizes, "shard", "left_anti")
        digests = self._live().select("digest", self._shard()).join(sizes.fillna(0), "shard")
        rebuilt = digests.groupBy("shard").applyInArrow(_rebuild, _FILTERS)
        self.filters = stored(rebuilt if kept is None else kept.unionByName(rebuilt), "digest-filters")

    def _update(self, digests: DataFrame, change: int) -> None:
        dealt = digests.select("digest", self._shard()).groupBy("shard")
        self.filters = stored(self.filters.groupBy("shard").cogroup(dealt).applyInArrow(_change(change), _FILTERS), "digest-filters")

    def insert(self, digested: DataFrame) -> DataFrame:
        """Add texts (``doc_id``, ``digest``); returns ``digest``, ``keep_id``, ``group_size`` of repeated ones."""
        merged = stored(digested.mapInArrow(_collapse, "digest binary, last_id long, copies long"), "delivered-digests")
        self._make_room(merged)
        dealt = merged.select("*", self._shard()).groupBy("shard")
        probed = stored(self.filters.groupBy("shard").cogroup(dealt).applyInArrow(_probe, _PROBED), "probed-digests")
        self.filters = probed.where("slots is not null").select("shard", "slots", "spare", "held")
        found = probed.where("digest is not null").select("digest", "last_id", "copies", "hit")
        hits, new = found.where("hit"), found.where("not hit")
        asked = hits.select("digest").distinct()
        known = new.join(asked, "digest", "left_semi")
        if self.calls:
            known = known.unionByName(self._live(asked).withColumn("hit", F.lit(False)))
        totals = [F.max("last_id").alias("last_id"), F.sum("copies").alias("copies"), F.min("hit").alias("chance")]
        verified = stored(known.unionByName(hits).groupBy("digest").agg(*totals), "repeated-texts")
        # What only ever hit is not live: another text has the same fingerprint.
        chance = verified.where("chance")
        if not chance.isEmpty():
            self._update(chance, 1)
        touched = new.drop("hit").join(verified.select("digest"), "digest", "left_anti").unionByName(verified.drop("chance"))
        self._append(touched)
        return touched.where("copies > 1").toDF("digest", "keep_id", "group_size")

    def delete(self, digested: DataFrame) -> None:
        """Take texts out, whichever document carried them; texts that are not live are ignored."""
        if not self.calls:
            return
        gone = stored(self._live(digested.select("digest").distinct()), "deleted-texts")
        self._update(gone, -1)
        self._append(gone.withColumn("copies", F.lit(0).cast("long")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs`` (``doc_id``, ``text``): the copy that stays and the number of copies.

    Texts are equal when they are identical; null counts as empty. The copy with the
    largest ``doc_id`` stays; a row that landed twice counts as two copies, both marked as
    kept. Other columns are ignored; an empty table gives an empty table.
    """
    digested = stored(digests(docs), "digests")
    repeated = DigestIndex().insert(digested)
    keep = F.coalesce("keep_id", "doc_id")
    return digested.join(repeated, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the last copy of every text, all columns unchanged.

    Of rows that landed twice, with equal ``doc_id`` and text, one stays. Different texts
    under one ``doc_id`` are judged apart.
    """
    copies = exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", "text_sha256", "kept").count()
    copies = stored(copies.where("not kept or count > 1").select("doc_id", F.unhex("text_sha256").alias("digest"), "kept"), "exact-duplicates")
    same = lambda rows: docs["doc_id"].eqNullSafe(rows["doc_id"]) & (_digest(docs) == rows["digest"])
    twice = copies.where("kept")
    once = docs.join(twice, same(twice), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(copies, same(copies), "left_anti").unionByName(once)
