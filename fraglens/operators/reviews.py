"""Support for manual reviews: what to look at next, what was known then, and how rules line up with verdicts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.rules import DEFAULT_RULES, SEVERITY_ORDER, Rule, is_anomalous
from fraglens.functions.time import MICROS_PER_SECOND, utc_date
from fraglens.operators.graph import connected_components
from fraglens.operators.models import latest_verdicts
from fraglens.sources.workspace import ensure_checkpoint_dir

#: Feature columns in table order, which also breaks ties between versions of a player-day.
FEATURE_VALUES = (
    "total_sessions", "total_matches", "total_events", "total_kills", "total_deaths", "total_assists",
    "kd_ratio", "avg_accuracy", "avg_reaction_time_ms", "avg_movement_speed", "avg_headshot_ratio",
    "max_accuracy", "min_reaction_time_ms", "max_movement_speed", "total_anomalies", "risk_score",
)

#: Thresholds tried for each rule, by rule name.
SWEEP: dict[str, tuple[float, ...]] = {
    "accuracy": (0.75, 0.8, 0.85, 0.9, 0.95),
    "reaction_time": (60, 80, 100, 120, 140),
    "speed": (10, 12.5, 15, 20, 30),
    "headshot_ratio": (0.4, 0.5, 0.6, 0.7, 0.8),
    "view_snap": (60, 75, 90, 120, 150),
}


def point_in_time_features(verdicts: DataFrame, features: DataFrame) -> DataFrame:
    """Each review case with the player's newest daily features that had been written by then.

    Features written after a review never reach its row, so a model trained on the result
    sees nothing from the future. Feature columns are NULL where nothing was known.
    """
    case = ["case_id", "player_id", "reviewed_at", "verdict"]
    versions = features.select(
        F.col("player_id").alias("_player"), F.struct("feature_date", "last_updated", *FEATURE_VALUES).alias("known")
    )
    known = (F.col("player_id") == F.col("_player")) & (F.col("known.last_updated") <= F.col("reviewed_at"))
    # The largest struct is the newest version: NULL sorts below and NaN above all numbers.
    newest = verdicts.select(*case).join(versions, known, "left").groupBy(*case).agg(F.max("known").alias("known"))
    return newest.select(*case, "known.*")


def _numbered(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``place``, its row number by ``order``, counted range by range and never in one task."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").count()
    starts = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_row", within).join(starts, "_range").withColumn("place", F.col("_start") + F.col("_row")).drop("_range", "_row", "_start")


def review_queue(anomalies: DataFrame, features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Players with flags newer than their last review, riskiest first.

    Replayed anomaly rows count once. ``max_risk`` is the player's highest daily risk, and
    players without one come last.
    """
    last = verdicts.groupBy("player_id").agg(
        F.max(F.struct("reviewed_at", "case_id", "verdict")).alias("last")
    ).select("player_id", F.col("last.verdict").alias("last_verdict"), F.col("last.reviewed_at").alias("last_reviewed_at"))
    flags = anomalies.where("player_id IS NOT NULL AND event_time IS NOT NULL").distinct()
    severity = F.array_position(F.array(*map(F.lit, SEVERITY_ORDER)), F.col("severity"))
    waiting = (
        flags.join(last, "player_id", "left")
        .where("last_reviewed_at IS NULL OR event_time > last_reviewed_at")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("open_flags"),
            F.min("event_time").alias("first_flag"),
            F.max("event_time").alias("last_flag"),
            F.min(F.when(severity > 0, severity)).cast("int").alias("_worst"),
            F.first("last_verdict").alias("last_verdict"),
            F.first("last_reviewed_at").alias("last_reviewed_at"),
        )
    )
    risk = features.groupBy("player_id").agg(F.max("risk_score").alias("max_risk"))
    placed = _numbered(waiting.join(risk, "player_id", "left"), F.desc_nulls_last("max_risk"), F.asc("player_id"))
    return placed.select(
        "player_id", "place", "open_flags", "first_flag", "last_flag",
        F.get(F.array(*map(F.lit, SEVERITY_ORDER)), F.col("_worst") - 1).alias("worst_severity"),
        "last_verdict", "last_reviewed_at", "max_risk",
    )


def rule_threshold_sweep(
    events: DataFrame, verdicts: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, sweep: dict[str, tuple[float, ...]] = SWEEP
) -> DataFrame:
    """Each rule at looser and stricter thresholds: what it flags, and precision and recall against bans.

    Events are counted per player first, so raw rows are read once and shuffled only as
    one row of counters per player. Every threshold has a row, whether or not it fires.
    """
    tried = [replace(rule, threshold=float(at)) for rule in rules for at in sweep[rule.name]]
    players = (
        events.where("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(*[F.count_if(rule.fires()).alias(f"_{i}") for i, rule in enumerate(tried)])
        .join(latest_verdicts(verdicts), "player_id", "left")
    )
    each = F.array(*[
        F.struct(F.lit(r.metric).alias("metric"), F.lit(r.threshold).alias("threshold"), F.col(f"_{i}").alias("hits"))
        for i, r in enumerate(tried)
    ])
    hit, banned = F.col("hits") > 0, F.col("verdict") == "banned"
    found = players.select("verdict", F.inline(each)).groupBy("metric", "threshold").agg(
        F.sum("hits").alias("flagged_events"),
        F.count_if(hit).alias("flagged_players"),
        F.count_if(hit & banned).alias("banned"),
        F.count_if(hit & (F.col("verdict") == "cleared")).alias("cleared"),
        F.count_if(banned).alias("_all_banned"),
    )
    rows = events.sparkSession.createDataFrame([(r.metric, r.threshold) for r in tried], "metric string, threshold double")
    counts = ["flagged_events", "flagged_players", "banned", "cleared", "_all_banned"]
    return rows.join(found, ["metric", "threshold"], "left").fillna(0, counts).select(
        "metric", "threshold", *counts[:4],
        F.try_divide("banned", F.col("banned") + F.col("cleared")).alias("precision"),
        F.try_divide("banned", "_all_banned").alias("recall"),
    )


def account_links(logins: DataFrame, events: DataFrame) -> DataFrame:
    """Edges (``u``, ``v``) between accounts used together on a UTC day.

    Accounts are used together if they log in with the same client session or the same
    device, or from the same network while playing in the same match. All accounts that
    share such a trait are tied to the smallest of them, so a trait shared by many costs
    one edge an account.
    """
    def named(column: str):
        value = F.lower(F.trim(column))
        return F.when(value != "", value)

    day = utc_date("login_time").alias("day")
    used = logins.where("player_id IS NOT NULL AND login_time IS NOT NULL")
    sessions = used.select(day, "player_id", F.lit("session").alias("kind"), F.when(F.trim("session_id") != "", F.col("session_id")).alias("trait"))
    devices = used.select(day, "player_id", F.lit("device").alias("kind"), named("device_id").alias("trait"))

    def shared(rows: DataFrame, trait: str) -> DataFrame:
        """Rows whose trait two or more accounts have that day."""
        rows = rows.where(F.col(trait).isNotNull()).distinct()
        several = rows.groupBy("day", trait).agg(F.min("player_id").alias("a"), F.max("player_id").alias("b")).where("a != b")
        return rows.join(several.select("day", trait), ["day", trait], "left_semi")

    networks = shared(used.select(day, "player_id", named("network_id").alias("network")), "network")
    played = events.where("player_id IS NOT NULL AND event_time IS NOT NULL").select(
        utc_date("event_time").alias("day"), "player_id", F.when(F.trim("match_id") != "", F.col("match_id")).alias("match")
    )
    together = networks.join(shared(played, "match"), ["day", "player_id"]).select(
        "day", "player_id", F.lit("network and match").alias("kind"), F.to_json(F.struct("network", "match")).alias("trait")
    )
    traits = sessions.unionByName(devices).where("trait IS NOT NULL").distinct().unionByName(together)
    key = ["day", "kind", "trait"]
    smallest = traits.groupBy(*key).agg(F.min("player_id").alias("v"), F.max("player_id").alias("w")).where("v != w").drop("w")
    return traits.join(smallest, key).select(F.col("player_id").alias("u"), "v").distinct()


def account_link_clusters(logins: DataFrame, events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Clusters of linked accounts with the standing verdict of each and the number of banned members."""
    members = connected_components(account_links(logins, events)).toDF("player_id", "cluster_id")
    judged = members.join(latest_verdicts(verdicts), "player_id", "left")
    clusters = judged.groupBy("cluster_id").agg(
        F.count("*").alias("players"), F.count_if(F.col("verdict") == "banned").alias("banned_players")
    )
    return judged.join(clusters, "cluster_id").select("player_id", "cluster_id", "players", "verdict", "banned_players")


def flag_precision(anomalies: DataFrame, case_flags: DataFrame, verdicts: DataFrame) -> DataFrame:
    """How often the flags of each rule and severity led to a ban in the cases they were attached to.

    A flag's verdict is that of the newest case linked to its event. Replayed flags and
    repeated links count once; ``precision`` is NULL where no flag was banned or cleared.
    """
    flags = anomalies.where("event_id IS NOT NULL").select(
        F.substring_index("anomaly_reason", "=", 1).alias("rule"), "severity", "event_id"
    ).distinct()
    newest = F.max_by("verdict", F.struct("reviewed_at", "case_id")).alias("verdict")
    reviewed = case_flags.select("case_id", "event_id").join(verdicts, "case_id").groupBy("event_id").agg(newest)
    counted = flags.join(reviewed, "event_id", "left").groupBy("rule", "severity").agg(
        F.count("*").alias("flags"),
        *[F.count_if(F.col("verdict") == v).alias(v) for v in ("banned", "cleared", "inconclusive")],
        F.count_if(F.col("verdict").isNull()).alias("unreviewed"),
    )
    return counted.withColumn("precision", F.try_divide("banned", F.col("banned") + F.col("cleared")))


def evidence_clips(raw: DataFrame, margin_seconds: int = 30) -> DataFrame:
    """Each player's events from ``margin_seconds`` before to as long after a flagged one, as clips.

    Covers that overlap or touch form one clip. Flagged events are first summed up in spans
    of twice the margin: those of one span always share a clip, so the ordered step sees one
    row per player and span however many events a player has.
    """
    margin = margin_seconds * MICROS_PER_SECOND
    at = F.unix_micros("event_time")
    span = F.floor(at / F.lit(2 * margin)).alias("_span")
    events = raw.where("player_id IS NOT NULL AND event_time IS NOT NULL").select(
        "player_id", "event_time", "event_id", "session_id", "match_id", "event_type",
        F.coalesce(is_anomalous(), F.lit(False)).alias("flagged"),
        "accuracy", "reaction_time_ms", "movement_speed", "headshot_ratio", "view_angle_change", span,
    )
    spans = events.where("flagged").groupBy("player_id", "_span").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count("*").alias("_flags")
    )
    by_time = Window.partitionBy("player_id").orderBy("_span")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_time) > 2 * margin, F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_clip", F.sum("_opens").over(by_time))
    clips = numbered.groupBy("player_id", "_clip").agg(
        F.timestamp_micros(F.min("_first") - margin).alias("clip_start"),
        F.timestamp_micros(F.max("_last") + margin).alias("clip_end"),
        F.sum("_flags").alias("clip_flags"),
        F.sequence(F.min("_span") - 1, F.max("_span") + 1).alias("_spans"),
    )
    # An event in a clip is within the margin of a flagged one, hence in its span or a neighbouring one.
    reach = clips.select("player_id", "clip_start", "clip_end", "clip_flags", F.explode("_spans").alias("_span"))
    shown = events.join(reach, ["player_id", "_span"]).where("event_time BETWEEN clip_start AND clip_end")
    return shown.select(
        "player_id", "clip_start", "clip_end", "clip_flags", "event_time", "event_id", "session_id", "match_id", "event_type",
        "flagged", "accuracy", "reaction_time_ms", "movement_speed", "headshot_ratio", "view_angle_change",
    )
