"""Per-session sequences: running counters, movement, kill streaks and gap sessions.

Rows of a client session are ordered by event time, then event id (NULL last),
then receive time.  The scans use :mod:`fraglens.operators.ordered`, which
splits a long session into time buckets so no single task has to hold a hot
player's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.time import seconds_between
from fraglens.operators import ordered as O

SESSION_KEY = ["player_id", "session_id"]


def _session_rows(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("player_id").isNotNull() & F.col("session_id").isNotNull() & F.col("event_time").isNotNull()
    )


def session_running_totals(raw: DataFrame, bucket_seconds: int = O.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running kills, deaths, assists and damage dealt within each session, current row included."""
    rows = O.with_bucket(
        _session_rows(raw).select(
            "event_id", "event_time", "event_received", "player_id", "session_id",
            "kills", "deaths", "assists", "damage_dealt",
        ),
        SESSION_KEY,
        "event_time",
        bucket_seconds,
    )
    sums = O.running_sums(
        rows,
        SESSION_KEY,
        O.event_order(),
        {
            "run_kills": F.col("kills").cast("long"),
            "run_deaths": F.col("deaths").cast("long"),
            "run_assists": F.col("assists").cast("long"),
            "run_damage_dealt": F.col("damage_dealt").cast("long"),
        },
    )
    return sums.select(
        "event_id", "event_time", "event_received", "player_id", "session_id",
        "run_kills", "run_deaths", "run_assists", "run_damage_dealt",
    )


def session_trajectory(raw: DataFrame, bucket_seconds: int = O.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Step distance and time from the previous event, implied speed and cumulative path length."""
    rows = O.with_bucket(
        _session_rows(raw).select(
            "event_id", "event_time", "event_received", "player_id", "session_id",
            "position_x", "position_y", "position_z",
        ),
        SESSION_KEY,
        "event_time",
        bucket_seconds,
    )
    with_prev = O.previous_values(
        rows,
        SESSION_KEY,
        O.event_order(),
        {
            "_px": F.col("position_x"),
            "_py": F.col("position_y"),
            "_pz": F.col("position_z"),
            "_pt": F.col("event_time"),
        },
    )
    dist = F.sqrt(
        F.pow(F.col("position_x") - F.col("_px"), 2)
        + F.pow(F.col("position_y") - F.col("_py"), 2)
        + F.pow(F.col("position_z") - F.col("_pz"), 2)
    )
    steps = with_prev.select(
        "*",
        F.when(~F.col("_has_prev"), F.lit(0.0)).otherwise(dist).alias("step_distance"),
        F.when(F.col("_has_prev"), seconds_between("event_time", "_pt")).alias("seconds_since_prev"),
    )
    speed = F.when(
        F.col("seconds_since_prev") != 0, F.col("step_distance") / F.col("seconds_since_prev")
    )
    with_path = O.running_sums(steps, SESSION_KEY, O.event_order(), {"path_length": F.col("step_distance")})
    return with_path.select(
        "event_id", "event_time", "player_id", "session_id", "step_distance", "seconds_since_prev",
        speed.alias("implied_speed"), "path_length",
    )


def kill_streaks(raw: DataFrame, bucket_seconds: int = O.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per session: the most kills in a run of rows without dying, the number of runs, and death rows.

    A death row (deaths > 0) ends a run.  Each row gets the running number of
    death rows up to it; non-death rows sharing that number form one run, so the
    runs are summed by an ordinary (map-side combined) aggregation.
    """
    rows = O.with_bucket(
        _session_rows(raw).select(
            "event_id", "event_time", "event_received", "player_id", "session_id", "kills",
            F.coalesce(F.col("deaths") > 0, F.lit(False)).alias("is_death"),
        ),
        SESSION_KEY,
        "event_time",
        bucket_seconds,
    )
    numbered = O.running_sums(
        rows, SESSION_KEY, O.event_order(), {"_run": F.col("is_death").cast("long")}
    )
    alive = ~F.col("is_death")
    runs = numbered.groupBy(*SESSION_KEY, "_run").agg(
        F.sum(F.when(alive, F.col("kills"))).alias("run_kills"),
        F.count_if(alive).alias("rows_alive"),
        F.count_if("is_death").alias("death_rows"),
    )
    return runs.groupBy(*SESSION_KEY).agg(
        F.coalesce(F.max(F.when(F.col("rows_alive") > 0, F.coalesce("run_kills", F.lit(0)))), F.lit(0)).cast("long").alias("best_streak_kills"),
        F.count_if(F.col("rows_alive") > 0).alias("streaks"),
        F.sum("death_rows").alias("death_rows"),
    )


def gap_sessions(raw: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 86_400) -> DataFrame:
    """Split each player's events into play sessions ended by more than ``gap_minutes`` of inactivity.

    A row starts a session when it is the player's first or comes more than
    ``gap_minutes`` after the previous row (exactly ``gap_minutes`` continues it).
    The previous row comes from the bucketed scan, the session number is a
    running count of starts, and the sessions are then summarised by an
    ordinary aggregation that combines map-side, so neither a hot player nor one
    very long session is handled by a single task.
    """
    rows = O.with_bucket(
        raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull()).select(
            "event_id", "event_time", "event_received", "player_id", "session_id"
        ),
        ["player_id"],
        "event_time",
        bucket_seconds,
    )
    keys = ["player_id"]
    with_prev = O.previous_values(rows, keys, O.event_order(), {"_prev_time": F.col("event_time")})
    gap_us = F.unix_micros("event_time") - F.unix_micros("_prev_time")
    starts = with_prev.select(
        *rows.columns,
        (~F.col("_has_prev") | (gap_us > F.lit(gap_minutes * 60 * 1_000_000))).cast("long").alias("_start"),
    )
    numbered = O.running_sums(starts, keys, O.event_order(), {"_session_no": F.col("_start")})
    return numbered.groupBy("player_id", "_session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("client_sessions"),
    ).select("player_id", "session_start", "session_end", "events", "client_sessions")
