"""Ranking and summary reports over the raw, anomaly and feature tables.

Top-k reports keep ``orderBy`` directly before ``limit`` so Spark plans a
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, with no full sort.  Ties are broken by the row key so the
output is deterministic.  Grouped summaries aggregate map-side first, so a hot
key (one player or match with a large share of rows) is combined inside every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions import rules as R
from fraglens.functions.time import seconds_between, utc_date
from fraglens.operators.detection import flagged_flag


# Leading or trailing white space, Unicode separators included.
SURROUNDING_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


# ---------------------------------------------------------------- top-k lists


def latest_events(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest raw events with their key metrics."""
    return raw.orderBy(F.desc_nulls_last("event_time"), F.asc_nulls_last("event_id")).limit(n).select(
        "event_id", "event_time", "player_id", "accuracy", "movement_speed", "reaction_time_ms"
    )


def latest_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest anomaly rows with type, severity and reason."""
    return anomalies.orderBy(F.desc_nulls_last("event_time"), F.asc_nulls_last("event_id")).limit(n).select(
        "event_id", "event_time", "player_id", "anomaly_type", "severity", "anomaly_reason"
    )


def latest_features(features: DataFrame, n: int = 20) -> DataFrame:
    """Feature rows of the newest days, riskiest first, with one global limit."""
    return features.orderBy(
        F.desc_nulls_last("feature_date"), F.desc_nulls_last("risk_score"), F.asc_nulls_last("player_id")
    ).limit(n).select(
        "feature_date", "player_id", "total_kills", "total_deaths", "kd_ratio", "avg_accuracy", "risk_score"
    )


def _riskiest(features: DataFrame, n: int) -> DataFrame:
    return features.orderBy(
        F.desc_nulls_last("risk_score"), F.asc_nulls_last("feature_date"), F.asc_nulls_last("player_id")
    ).limit(n)


def top_risk(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` riskiest player-days over all days; a player can repeat."""
    return _riskiest(features, n).select(
        "player_id", "total_kills", "total_deaths", "kd_ratio", "avg_accuracy", "risk_score"
    )


def top_risk_days(features: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`top_risk`, keeping the feature date."""
    return _riskiest(features, n).select(
        "feature_date", "player_id", "total_kills", "total_deaths", "kd_ratio", "avg_accuracy", "risk_score"
    )


def suspects(features: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` riskiest player-days with accuracy, peak speed and anomaly count, for review."""
    return _riskiest(features, n).select(
        "player_id", "avg_accuracy", "max_movement_speed", "total_anomalies", "risk_score"
    )


def top_flagged_players(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` players with the most anomaly rows, split by severity, ranked."""
    per_player = (
        anomalies.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("anomalies"),
            F.count_if(F.col("severity") == "critical").alias("critical"),
            F.count_if(F.col("severity") == "high").alias("high"),
            F.count_if(F.col("severity") == "medium").alias("medium"),
            F.min("event_time").alias("first_anomaly"),
            F.max("event_time").alias("last_anomaly"),
        )
    )
    top = per_player.orderBy(F.desc("anomalies"), F.asc("player_id")).limit(n)
    # The window runs over at most n rows, after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("anomalies"), F.asc("player_id"))).cast("int")
    return top.select(
        rank.alias("rank"), "player_id", "anomalies", "critical", "high", "medium", "first_anomaly", "last_anomaly"
    )


# ------------------------------------------------------------- table summaries


def event_summary(raw: DataFrame) -> DataFrame:
    """One row: events, distinct players and matches, first and last UTC event dates."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("player_id").alias("unique_players"),
        F.count_distinct("match_id").alias("unique_matches"),
        utc_date(F.min("event_time")).alias("earliest_event"),
        utc_date(F.max("event_time")).alias("latest_event"),
    )


def anomaly_daily_breakdown(anomalies: DataFrame) -> DataFrame:
    """Per UTC day, type and severity: anomaly rows, distinct players and distinct events."""
    return (
        anomalies.where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "anomaly_type", "severity")
        .agg(
            F.count(F.lit(1)).alias("anomalies"),
            F.count_distinct("player_id").alias("players"),
            F.count_distinct("event_id").alias("events"),
        )
    )


def repeat_offenders(anomalies: DataFrame, min_days: int = 3) -> DataFrame:
    """Players flagged on at least ``min_days`` UTC days, with counts, span and worst severity."""
    base = anomalies.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
    per_player = base.groupBy("player_id").agg(
        F.count_distinct(utc_date("event_time")).alias("flagged_days"),
        F.count(F.lit(1)).alias("anomalies"),
        utc_date(F.min("event_time")).alias("first_day"),
        utc_date(F.max("event_time")).alias("last_day"),
        F.min(R.severity_rank("severity")).alias("_worst"),
    )
    return per_player.where(F.col("flagged_days") >= min_days).select(
        "player_id", "flagged_days", "anomalies", "first_day", "last_day",
        R.severity_label(F.col("_worst")).alias("worst_severity"),
    )


def match_summary(raw: DataFrame) -> DataFrame:
    """One row per match: span, players, sessions, events, kills, deaths and flagged counts."""
    base = raw.where(F.col("match_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "match_id", "event_time", "player_id", "session_id", "kills", "deaths",
        R.is_anomalous().alias("flagged"),
    )
    return base.groupBy("match_id").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        _sum0("kills").alias("kills"),
        _sum0("deaths").alias("deaths"),
        F.count_if(F.col("flagged")).alias("flagged_events"),
        F.count_distinct(F.when(F.col("flagged"), F.col("player_id"))).alias("flagged_players"),
    )


def team_kill_balance(raw: DataFrame) -> DataFrame:
    """Per match and team: players, kills, deaths, damage and the team's share of the match's kills."""
    per_team = (
        raw.where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull())
        .groupBy("match_id", "team_id")
        .agg(
            F.count_distinct("player_id").alias("players"),
            _sum0("kills").alias("kills"),
            _sum0("deaths").alias("deaths"),
            _sum0("damage_dealt").alias("damage_dealt"),
            _sum0("damage_taken").alias("damage_taken"),
        )
    )
    # A window over the aggregated rows; a match has only a handful of teams.
    match_kills = F.sum("kills").over(Window.partitionBy("match_id"))
    return per_team.select(
        "match_id", "team_id", "players", "kills", "deaths", "damage_dealt", "damage_taken",
        F.when(match_kills != 0, F.col("kills") / match_kills).alias("kill_share"),
    )


def weapon_stats(raw: DataFrame) -> DataFrame:
    """Per weapon: events, players, kills, mean accuracy and headshot ratio, flagged share."""
    return (
        raw.where(F.col("weapon_id").isNotNull())
        .groupBy("weapon_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("player_id").alias("players"),
            _sum0("kills").alias("kills"),
            F.avg("accuracy").alias("avg_accuracy"),
            F.avg("headshot_ratio").alias("avg_headshot_ratio"),
            (F.sum(flagged_flag()) / F.count(F.lit(1))).alias("flagged_share"),
        )
    )


def region_version_mix(raw: DataFrame) -> DataFrame:
    """Events, players and flagged share per normalised region and client version."""
    return (
        raw.select(
            F.lower(F.regexp_replace(F.col("region"), SURROUNDING_SPACE, "")).alias("region"),
            "client_version", "player_id",
            flagged_flag().alias("flag"),
        )
        .groupBy("region", "client_version")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("player_id").alias("players"),
            (F.sum("flag") / F.count(F.lit(1))).alias("flagged_share"),
        )
    )


def daily_active_players(raw: DataFrame) -> DataFrame:
    """Per UTC day: distinct players and sessions, events, and players seen for the first time."""
    base = raw.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("day"), "player_id", "session_id"
    )
    daily = base.groupBy("day").agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )
    first_days = (
        base.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_players"))
    )
    return daily.join(first_days, "day", "left").select(
        "day", "players", "sessions", "events", F.coalesce(F.col("new_players"), F.lit(0)).alias("new_players")
    )


def player_lifetime_stats(raw: DataFrame) -> DataFrame:
    """Per player over the whole raw history: span, active days, volumes, combat totals, means."""
    return (
        raw.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count_distinct(utc_date("event_time")).alias("active_days"),
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("session_id").alias("total_sessions"),
            F.count_distinct("match_id").alias("total_matches"),
            F.sum("kills").cast("long").alias("total_kills"),
            F.sum("deaths").cast("long").alias("total_deaths"),
            F.avg("accuracy").alias("avg_accuracy"),
            F.avg("reaction_time_ms").alias("avg_reaction_time_ms"),
        )
    )


def session_summary(raw: DataFrame) -> DataFrame:
    """One row per (player, client session): span, volume, combat totals, peak speed, flagged rows."""
    base = raw.where(
        F.col("player_id").isNotNull() & F.col("session_id").isNotNull() & F.col("event_time").isNotNull()
    )
    agg = base.groupBy("player_id", "session_id").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        _sum0("kills").alias("kills"),
        _sum0("deaths").alias("deaths"),
        F.max("movement_speed").alias("max_movement_speed"),
        F.sum(flagged_flag()).cast("long").alias("flagged_events"),
    )
    return agg.select(
        "player_id", "session_id", "start_time", "end_time",
        seconds_between("end_time", "start_time").alias("duration_seconds"),
        "events", "distinct_events", "kills", "deaths", "max_movement_speed", "flagged_events",
    )


# ------------------------------------------------------- approximate summaries


def approx_daily_players(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: exact event count and a HyperLogLog++ estimate of distinct players."""
    return (
        raw.where(F.col("event_time").isNotNull() & F.col("player_id").isNotNull())
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("player_id", rsd=relative_error).cast("double").alias("players_estimate"),
        )
    )


def reaction_time_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per player: sample count and approximate 5th, 50th and 95th percentile reaction time."""
    q = F.percentile_approx("reaction_time_ms", [0.05, 0.5, 0.95], accuracy)
    agg = (
        raw.where(F.col("player_id").isNotNull() & F.col("reaction_time_ms").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    )
    return agg.select(
        "player_id", "samples",
        F.col("_q")[0].cast("int").alias("p05"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p95"),
    )


def ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC event day: event count and approximate 50th, 90th, 99th percentile receive delay."""
    base = raw.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("day"),
        seconds_between("event_received", "event_time").alias("delay_seconds"),
    )
    agg = base.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
