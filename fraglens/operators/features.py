"""Daily per-player features and the rule-based risk score.

``daily_features`` builds one row per (UTC day, player) from raw events and
anomaly rows.  Both sides aggregate on the same key, so the left join that
attaches anomaly counts reuses their hash partitioning and adds no shuffle of
its own.  Aggregation is partial (map-side) first, so a very active player's
rows are combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.functions.time import run_timestamp, utc_date

FEATURE_KEY = ["feature_date", "player_id"]


@dataclass(frozen=True)
class RiskWeights:
    """Coefficients of the linear risk score.

    risk = accuracy_weight * (avg_accuracy - accuracy_center)
         + (reaction_center_s - avg_reaction_time_ms / 1000)
         + (avg_movement_speed - speed_center) / speed_scale
         + anomaly_weight * total_anomalies
    """

    accuracy_weight: float = 2.0
    accuracy_center: float = 0.5
    reaction_center_s: float = 0.2
    speed_center: float = 5.0
    speed_scale: float = 25.0
    anomaly_weight: float = 0.1


DEFAULT_WEIGHTS = RiskWeights()


def kd_ratio(kills: Column | str, deaths: Column | str) -> Column:
    """kills / (deaths + 1); NULL when the divisor is 0 (negative deaths in dirty data)."""
    k = F.col(kills) if isinstance(kills, str) else kills
    d = F.col(deaths) if isinstance(deaths, str) else deaths
    return F.try_divide(k.cast("double"), (d + F.lit(1)).cast("double"))


def risk_score(weights: RiskWeights = DEFAULT_WEIGHTS) -> Column:
    """Linear, unclamped risk score; NULL when any of the three averages is NULL."""
    w = weights
    return (
        F.lit(w.accuracy_weight) * (F.col("avg_accuracy") - F.lit(w.accuracy_center))
        + (F.lit(w.reaction_center_s) - F.col("avg_reaction_time_ms") / F.lit(1000.0))
        + (F.col("avg_movement_speed") - F.lit(w.speed_center)) / F.lit(w.speed_scale)
        + F.lit(w.anomaly_weight) * F.col("total_anomalies")
    )


def player_day_stats(events: DataFrame) -> DataFrame:
    """Per (UTC day of event_time, player): activity, combat totals and metric statistics.

    Distinct sessions and matches use ``count_distinct``: Catalyst expands the
    rows once per distinct column and de-duplicates them in the shuffle, so a
    hot player-day with very many distinct ids is spread over tasks.  A
    ``size(collect_set(...))`` would avoid the expansion but hold every distinct
    id of a key in one task's buffer.
    """
    base = events.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
    return base.groupBy(utc_date("event_time").alias("feature_date"), F.col("player_id")).agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("match_id").alias("total_matches"),
        F.count("event_id").alias("total_events"),
        F.sum("kills").alias("total_kills"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("assists").alias("total_assists"),
        F.avg("accuracy").alias("avg_accuracy"),
        F.avg("reaction_time_ms").alias("avg_reaction_time_ms"),
        F.avg("movement_speed").alias("avg_movement_speed"),
        F.avg("headshot_ratio").alias("avg_headshot_ratio"),
        F.max("accuracy").alias("max_accuracy"),
        F.min("reaction_time_ms").alias("min_reaction_time_ms"),
        F.max("movement_speed").alias("max_movement_speed"),
    )


def anomaly_day_stats(anomalies: DataFrame) -> DataFrame:
    """Per (UTC day, player): anomaly rows (repeats count) and the sorted set of their types."""
    base = anomalies.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
    return base.groupBy(utc_date("event_time").alias("feature_date"), F.col("player_id")).agg(
        F.count(F.lit(1)).alias("anomaly_rows"),
        F.sort_array(F.collect_set("anomaly_type")).alias("types"),
        F.count_distinct("anomaly_type").alias("distinct_anomaly_types"),
    )


def attach_anomalies(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join anomaly counts to player-days; player-days without anomalies get 0 and []."""
    joined = stats.join(counts, FEATURE_KEY, "left")
    return joined.select(
        *[F.col(c) for c in stats.columns],
        F.coalesce(F.col("anomaly_rows"), F.lit(0)).alias("total_anomalies"),
        F.coalesce(F.col("types"), F.array().cast("array<string>")).alias("anomaly_types"),
    )


def score_features(
    with_anomalies: DataFrame,
    now: dt.datetime | None = None,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add K/D, risk score and ``last_updated``, then conform to the feature table schema."""
    scored = with_anomalies.select(
        "*",
        kd_ratio("total_kills", "total_deaths").alias("kd_ratio"),
        risk_score(weights).alias("risk_score"),
        run_timestamp(now).alias("last_updated"),
    )
    return schemas.conform(scored, schemas.PLAYER_FEATURES_SCHEMA)


def daily_features(
    events: DataFrame,
    anomalies: DataFrame,
    now: dt.datetime | None = None,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Feature rows for every UTC day present in ``events``.

    Restrict both inputs to the same days before calling (see
    :func:`fraglens.sources.tables.scan_day`) to build a single day.
    Anomaly rows of player-days without raw events drop out.
    """
    stats = player_day_stats(events)
    counts = anomaly_day_stats(anomalies)
    return score_features(attach_anomalies(stats, counts), now, weights)


def latest_version(df: DataFrame, keys: list[str], order_col: str = "last_updated") -> DataFrame:
    """Collapse rows sharing ``keys`` to the one with the greatest ``order_col``.

    Uses ``max_by`` over a struct of all columns, an aggregate that combines
    map-side, so a key repeated many times is reduced inside each task first.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    collapsed = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_row"))
    return collapsed.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )
