"""Counting each topic record once, however often and in whatever order it lands.

A record is known by its topic, partition and offset. Which records repeat is found from
these keys alone; payloads are only shuffled for records that really landed twice.

Between deliveries the offsets seen so far are remembered as ranges without gaps. A range
never crosses a block of ``2 ** BLOCK_BITS`` offsets, so blocks are looked up and merged in
parallel: what is remembered grows with the gaps in the topic, plus one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEYS = ["topic", "topic_partition", "msg_offset"]
BLOCK_BITS = 20
RANGES_SCHEMA = "topic string, topic_partition int, block long, first_offset long, last_offset long"

_BLOCK = ["topic", "topic_partition", "block"]


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join offset ranges of a block that touch or overlap."""
    order = Window.partitionBy(*_BLOCK).orderBy("first_offset")
    reach = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_offset") > reach + 1, F.lit(True)).cast("long")
    run = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        ranges.withColumn("opens", opens)
        .withColumn("run", run)
        .groupBy(*_BLOCK, "run")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
        .drop("run")
    )


def seen_ranges(messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """The offsets of ``messages``, and those already in ``seen``, as ranges without gaps."""
    offset = F.col("msg_offset")
    single = messages.select(
        "topic", "topic_partition", F.shiftright(offset, BLOCK_BITS).alias("block"),
        offset.alias("first_offset"), offset.alias("last_offset"),
    )
    return merge_ranges(single if seen is None else single.unionByName(seen))


def relanded(messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Keys of records with several copies in ``messages``, or with ``known`` set if ``seen`` holds them."""
    keys = messages.groupBy(*MESSAGE_KEYS).agg(F.count("*").alias("copies"))
    if seen is None:
        return keys.where("copies > 1").select(*MESSAGE_KEYS, F.lit(False).alias("known"))
    block = F.shiftright("msg_offset", BLOCK_BITS).alias("block")
    asked = keys.select(*MESSAGE_KEYS, block, F.lit(None).cast("long").alias("last_offset"), "copies")
    ranges = seen.select("topic", "topic_partition", F.col("first_offset").alias("msg_offset"), "block", "last_offset", F.lit(0).alias("copies"))
    reach = F.max("last_offset").over(Window.partitionBy(*_BLOCK).orderBy("msg_offset"))
    marked = asked.unionByName(ranges).withColumn("known", F.coalesce(reach >= F.col("msg_offset"), F.lit(False)))
    return marked.where("copies > 1 or (copies = 1 and known)").select(*MESSAGE_KEYS, "known")


def first_landings(messages: DataFrame, marked: DataFrame) -> DataFrame:
    """``messages`` without known records, and with one copy of each repeated one.

    ``marked`` comes from :func:`relanded`. Store or cache it first: Spark then knows its
    size, and with few repeats the payloads are not shuffled at all.
    """
    once = messages.join(marked, MESSAGE_KEYS, "left_anti")
    again = messages.join(marked.where("not known"), MESSAGE_KEYS, "left_semi").dropDuplicates(MESSAGE_KEYS)
    return once.unionByName(again)
