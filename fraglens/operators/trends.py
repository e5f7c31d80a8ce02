"""Trends over a player's days: jumps against a baseline, rankings and tier history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens.functions.time import utc_date
from fraglens.operators import ordered as O
from fraglens.operators.features import FEATURE_KEY


def _day_number(col: str) -> Column:
    return F.unix_date(F.col(col))


# ------------------------------------------------------------- z-score jumps


def zscore_detection(raw: DataFrame, threshold: float = 3.0, window_days: int = 7, min_days: int = 3) -> DataFrame:
    """Player-days whose mean accuracy is over ``threshold`` standard deviations above the previous week.

    The baseline is the player's daily means on the ``window_days`` calendar days
    before, counting only days with rows.  The window runs over one row per
    player-day, so its partitions are bounded by the calendar, not by traffic.
    """
    acc = F.col("accuracy")
    daily = (
        raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull() & acc.isNotNull() & ~F.isnan(acc))
        .groupBy("player_id", utc_date("event_time").alias("day"))
        .agg(F.avg("accuracy").alias("day_mean"), F.count(F.lit(1)).alias("day_events"))
    )
    w = Window.partitionBy("player_id").orderBy(_day_number("day")).rangeBetween(-window_days, -1)
    based = daily.select(
        "*",
        F.count("day_mean").over(w).alias("base_days"),
        F.avg("day_mean").over(w).alias("base_mean"),
        F.stddev_samp("day_mean").over(w).alias("base_std"),
    )
    z = (F.col("day_mean") - F.col("base_mean")) / F.col("base_std")
    scored = based.where((F.col("base_days") >= min_days) & (F.col("base_std") > 0)).select("*", z.alias("z"))
    return scored.where(F.col("z") > threshold).select(
        "player_id", "day", "day_mean", "day_events", "base_days", "base_mean", "base_std", "z"
    )


# -------------------------------------------------------------- EWMA jumps


def _blocks_until_underflow(decay: float, block: int) -> int:
    """Number of whole blocks after which decay^(rows) is below the smallest double."""
    return int(math.ceil(-1100.0 / (block * math.log2(decay)))) + 1


def ewma_detection(
    raw: DataFrame,
    alpha: float = 0.2,
    jump: float = 0.3,
    bucket_seconds: int = 86_400,
    block: int = 512,
) -> DataFrame:
    """Events whose accuracy exceeds the player's running EWMA (before the event) by more than ``jump``.

    E_1 = a_1 and E_n = alpha*a_n + (1-alpha)*E_{n-1}, over a player's rows in
    event order.  Unrolled, E_{n-1} = sum_k w_k * d^(n-1-k) with d = 1-alpha,
    w_1 = a_1 and w_k = alpha*a_k, so it is a weighted sum that forgets:
    d^(n-1-k) drops below the smallest double after a few thousand rows.  The
    scan is therefore exact in double precision and bounded everywhere:

    1. each row's position in its player's order is a running count split by
       time bucket (no task holds a whole player);
    2. rows form blocks of ``block`` positions; inside a block a windowed sum of
       w_k * d^-(k - block start) gives the block's own share;
    3. each block's end value T_b is an aggregate; the value carried into block
       b is sum_j d^(block*(j-1)) * T_(b-j) over the few previous blocks whose
       weight has not underflowed.
    """
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1.0 - alpha
    # Keep d^-(block) far inside the double range.
    block = max(1, min(block, int(990 / -math.log2(decay))))
    acc = F.col("accuracy")
    rows = O.with_bucket(
        raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull() & acc.isNotNull() & ~F.isnan(acc))
        .select("event_id", "event_time", "event_received", "player_id", "accuracy"),
        ["player_id"],
        "event_time",
        bucket_seconds,
    )
    keys = ["player_id"]
    numbered = O.running_sums(rows, keys, O.event_order(), {"pos": F.lit(1).cast("long")})
    staged = numbered.select(
        "event_id", "event_time", "player_id", "accuracy", "pos",
        F.floor((F.col("pos") - 1) / F.lit(block)).cast("long").alias("_blk"),
        ((F.col("pos") - 1) % F.lit(block)).cast("int").alias("_r"),
        F.when(F.col("pos") == 1, F.col("accuracy")).otherwise(F.lit(alpha) * F.col("accuracy")).alias("_w"),
    )
    d = F.lit(decay)
    in_block = Window.partitionBy("player_id", "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        "*",
        F.coalesce(F.sum(F.col("_w") * F.pow(d, -F.col("_r"))).over(in_block), F.lit(0.0)).alias("_s"),
    )
    ends = staged.groupBy("player_id", "_blk").agg(
        F.sum(F.col("_w") * F.pow(d, F.lit(block - 1) - F.col("_r"))).alias("_t")
    )
    by_block = Window.partitionBy("player_id").orderBy("_blk")
    depth = _blocks_until_underflow(decay, block)
    carry = F.lit(0.0)
    for j in range(1, depth + 1):
        carry = carry + F.pow(d, F.lit(block * (j - 1))) * F.coalesce(F.lag("_t", j).over(by_block), F.lit(0.0))
    carried = ends.select("player_id", "_blk", carry.alias("_carry"))
    joined = local.join(carried, ["player_id", "_blk"], "inner")
    prev = F.pow(d, F.col("_r") - 1) * F.col("_s") + F.pow(d, F.col("_r")) * F.col("_carry")
    out = joined.select("event_id", "event_time", "player_id", "accuracy", "pos", prev.alias("prev_ewma"))
    return out.where((F.col("pos") > 1) & (F.col("accuracy") - F.col("prev_ewma") > jump)).select(
        "event_id", "event_time", "player_id", "accuracy", "prev_ewma"
    )


# ------------------------------------------------------------- risk rankings


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    split_col: str,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, exact, with a ``rank`` column.

    Two levels, so a large group is never ranked in one task: rows are first
    ranked within (group, hash of ``split_col`` mod ``spread``) and cut to ``k``;
    only those candidates (at most ``k * spread`` per group) are ranked again.
    """
    part = F.pmod(F.xxhash64(F.col(split_col)), F.lit(spread))
    staged = df.withColumn("_split", part)
    w1 = Window.partitionBy(*group_cols, "_split").orderBy(*order)
    candidates = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_split")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def risk_rank_daily(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest players of each day, ranked; one feature row per player-day."""
    scored = features.where(F.col("risk_score").isNotNull())
    ranked = top_k_per_group(
        scored, ["feature_date"], [F.desc("risk_score"), F.asc("player_id")], k, "player_id"
    )
    return ranked.select("feature_date", "rank", "player_id", "risk_score", "total_anomalies")


def player_risk_trend(features: DataFrame, days: int = 7) -> DataFrame:
    """Per player-day: risk score, its trailing ``days``-day mean and the change from the previous day.

    Expects one row per (feature_date, player_id); windows run over a player's
    days, bounded by the calendar.
    """
    base = features.where(F.col("player_id").isNotNull()).select(*FEATURE_KEY, "risk_score")
    by_day = Window.partitionBy("player_id").orderBy(_day_number("feature_date"))
    trailing = by_day.rangeBetween(-(days - 1), 0)
    previous = by_day.rangeBetween(-1, -1)
    return base.select(
        "feature_date", "player_id", "risk_score",
        F.avg("risk_score").over(trailing).alias("risk_7d"),
        F.count("risk_score").over(trailing).alias("days_7d"),
        (F.col("risk_score") - F.first("risk_score").over(previous)).alias("delta"),
    )


# -------------------------------------------------------------- tier history


def risk_tier(score: Column | str = "risk_score", low_below: float = 0.0, elevated_below: float = 1.0) -> Column:
    """unknown (NULL score), low (below ``low_below``), elevated (below ``elevated_below``) or high."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit("unknown"))
        .when(s < F.lit(low_below), F.lit("low"))
        .when(s < F.lit(elevated_below), F.lit("elevated"))
        .otherwise(F.lit("high"))
    )


HISTORY_COLUMNS = ["player_id", "risk_tier", "valid_from", "valid_to", "is_current"]
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def tier_versions(observations: DataFrame) -> DataFrame:
    """Collapse ``(player_id, feature_date, risk_tier)`` observations into tier versions.

    A version is a maximal run of consecutive observations with the same tier;
    its ``valid_to`` is the next version's first date (NULL while current).
    """
    w = Window.partitionBy("player_id").orderBy("feature_date")
    marked = observations.select(
        "*", (F.lag("risk_tier").over(w).isNull() | (F.lag("risk_tier").over(w) != F.col("risk_tier"))).alias("_new")
    )
    numbered = marked.select("*", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"))
    versions = numbered.groupBy("player_id", "_v").agg(
        F.first("risk_tier").alias("risk_tier"), F.min("feature_date").alias("valid_from")
    )
    nxt = Window.partitionBy("player_id").orderBy("valid_from")
    return versions.select(
        "player_id", "risk_tier", "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
    ).select(*HISTORY_COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current"))


def tier_observations(features: DataFrame) -> DataFrame:
    """One ``(player_id, feature_date, risk_tier)`` row per feature row with a player."""
    return features.where(F.col("player_id").isNotNull()).select(
        "player_id", "feature_date", risk_tier().alias("risk_tier")
    )


def merge_tier_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """SCD2 merge: extend a tier history with observations newer than each player's current version.

    Closed versions stay as they are.  The current version is re-derived together
    with the new observations: a continuing tier keeps its ``valid_from``; a
    changed tier closes it at the first new date and opens a new current version.
    """
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).select(
        "player_id", F.col("valid_from").alias("feature_date"), "risk_tier"
    )
    since = current.select("player_id", F.col("feature_date").alias("_since"))
    newer = observations.join(since, "player_id", "left").where(
        F.col("_since").isNull() | (F.col("feature_date") > F.col("_since"))
    ).select("player_id", "feature_date", "risk_tier")
    reopened = tier_versions(current.unionByName(newer))
    return closed.select(*HISTORY_COLUMNS).unionByName(reopened.select(*HISTORY_COLUMNS))


TIER_KEY = ["player_id", "feature_date"]
TIER_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("feature_date", T.DateType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("risk_score", T.DoubleType()),
    ]
)


def newest_scores(features: DataFrame) -> DataFrame:
    """The risk score of each player-day as last written; of several written at once the highest counts."""
    newest = F.max(F.struct("last_updated", "risk_score")).alias("newest")
    scored = features.where(F.col("player_id").isNotNull()).groupBy(*TIER_KEY).agg(newest)
    return scored.select(*TIER_KEY, "newest.last_updated", "newest.risk_score")


def revised_tier_history(history: DataFrame, scores: DataFrame, changed: DataFrame) -> DataFrame:
    """``history`` with the players of ``changed`` derived anew from all their ``scores``.

    New days may lie between or replace older ones, which can split and join versions
    anywhere, so the days themselves are needed and not only the versions made of them.
    """
    players = changed.select("player_id").distinct()
    tiers = scores.join(players, "player_id", "left_semi").select(*TIER_KEY, risk_tier().alias("risk_tier"))
    return history.join(players, "player_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(tier_versions(tiers))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every version of either history with ``change``: added, removed, changed or kept."""
    key = ["player_id", "valid_from"]
    old, new = (
        df.select(*key, F.struct("risk_tier", "valid_to", "is_current").alias(name)) for df, name in ((before, "old"), (after, "new"))
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "kept")
        .otherwise("changed")
    )
    version = F.coalesce("new", "old")
    return old.join(new, key, "full_outer").select(
        *key, version["risk_tier"].alias("risk_tier"), version["valid_to"].alias("valid_to"), version["is_current"].alias("is_current"),
        change.alias("change"),
    )
