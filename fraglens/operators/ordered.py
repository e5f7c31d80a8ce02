"""Ordered scans (running sums, previous row) that split hot groups.

A plain window ``partitionBy(player, session).orderBy(time)`` puts a whole group
into one task.  When one player or session holds a large share of all rows,
that task holds up the whole stage.  The helpers here run the window per time
bucket of the group instead, ``(group keys, bucket)``, and stitch the buckets
together with one small row per bucket:

* running sum = sum over earlier buckets of the group + running sum inside the bucket;
* previous row of a bucket's first row = last row of the group's previous non-empty bucket.

The bucket is derived from the ordering time, so the order inside a bucket
agrees with the order of the whole group.  The per-bucket summary holds one row
per (group, bucket). It is taken from the sorted rows of the bucket themselves, at
its first row, so that Spark reads and shuffles the input once for both, and is
joined back on the keys the windows partition by; adaptive execution broadcasts
it when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraglens.functions.time import MICROS_PER_SECOND

BUCKET_COL = "_bucket"
TIE_COL = "_tie"
DEFAULT_BUCKET_SECONDS = 3_600


def event_order(time_col: str = "event_time") -> list[Column]:
    """Row order inside a session: event time, then event id (NULL last), then receive time.

    Rows still tied are ordered by their input position, so every step of a scan
    sees the same total order.
    """
    return [
        F.col(time_col).asc(), F.col("event_id").asc_nulls_last(), F.col("event_received").asc(),
        F.col(TIE_COL).asc(),
    ]


def with_bucket(df: DataFrame, keys: list[str], time_col: str, bucket_seconds: int) -> DataFrame:
    """Deal rows out by ``keys`` and time bucket; adds the bucket, and the input position that breaks ties.

    Call it on rows straight from the scan: the position is then the order of the
    input files and rows, the same on every recomputation, so rows that tie on
    the ordering keep their input order, as a stable sort would.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    return df.select(
        "*",
        F.floor(F.unix_micros(F.col(time_col)) / F.lit(width)).cast("long").alias(BUCKET_COL),
        F.monotonically_increasing_id().alias(TIE_COL),
    ).repartition(*keys, BUCKET_COL)


def _sorted_bucket(df: DataFrame, part: list[str], order: list[Column]) -> WindowSpec:
    """The rows of a bucket in order.

    Positions are unique, so the columns after them never decide. They are named because
    the rows and their summary then need the same columns, which lets both use one shuffle.
    """
    return Window.partitionBy(*part).orderBy(*order, *(c for c in df.columns if c not in part))


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add running sums (current row included) of ``values`` within ``keys`` under ``order``.

    ``df`` must carry :data:`BUCKET_COL` (see :func:`with_bucket`).  NULL values add 0.
    """
    part = keys + [BUCKET_COL]
    inner = _sorted_bucket(df, part, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = df.select("*", *[F.coalesce(v, F.lit(0)).alias(f"_v_{n}") for n, v in values.items()])
    local = staged.select(
        *df.columns,
        F.count("*").over(inner).alias("_pos"),
        *[F.sum(f"_v_{n}").over(inner).alias(f"_in_{n}") for n in values],
        *[F.sum(f"_v_{n}").over(whole).alias(f"_tot_{n}") for n in values],
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.where("_pos = 1").select(
        *part, *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in values]
    )
    return local.join(offsets, part, "left").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(n) for n in values],
    )


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add, for each row, ``values`` evaluated on the previous row of its group (NULL for the first).

    Also adds ``_has_prev`` (false only for the group's first row).  ``df`` must
    carry :data:`BUCKET_COL`.
    """
    part = keys + [BUCKET_COL]
    inner = _sorted_bucket(df, part, order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    packed = F.struct(*[v.alias(n) for n, v in values.items()])
    local = df.select("*", packed.alias("_row")).select(
        *df.columns,
        F.row_number().over(inner).alias("_pos"),
        F.lag("_row").over(inner).alias("_lag"),
        F.last("_row").over(whole).alias("_last"),
    )
    prev_bucket = Window.partitionBy(*keys).orderBy(BUCKET_COL)
    carried = local.where("_pos = 1").select(*part, F.lag("_last").over(prev_bucket).alias("_carry"))
    previous = F.coalesce("_lag", "_carry")
    return local.join(carried, part, "left").select(
        *[F.col(c) for c in df.columns],
        previous.isNotNull().alias("_has_prev"),
        *[previous[n].alias(n) for n in values],
    )
