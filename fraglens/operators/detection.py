"""Rule-based detection over events, batch and stream alike.

``flag_events`` is a filter and a projection, with no shuffle and no state, so the
stream applies it per micro-batch and a backfill applies it to a table with the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.functions import rules as R
from fraglens.functions.time import utc_date


def flag_events(
    events: DataFrame,
    rules: tuple[R.Rule, ...] = R.DEFAULT_RULES,
    tiers: tuple[R.SeverityTier, ...] = R.DEFAULT_TIERS,
) -> DataFrame:
    """One evidence row per event that breaks any rule (events with NULL event_time are skipped).

    Evidence: ids, event time, the first firing rule's type and reason, the
    severity, the five metrics as ``original_*`` and the UTC event day.
    """
    flagged = events.where(F.col("event_time").isNotNull() & R.is_anomalous(rules))
    return flagged.select(
        "event_id",
        "event_time",
        "player_id",
        "session_id",
        "match_id",
        R.anomaly_type(rules).alias("anomaly_type"),
        R.anomaly_reason(rules).alias("anomaly_reason"),
        R.severity(tiers).alias("severity"),
        F.col("accuracy").alias("original_accuracy"),
        F.col("reaction_time_ms").alias("original_reaction_time_ms"),
        F.col("movement_speed").alias("original_movement_speed"),
        F.col("headshot_ratio").alias("original_headshot_ratio"),
        F.col("view_angle_change").alias("original_view_angle_change"),
        utc_date("event_time").alias("event_date"),
    )


def anomaly_rows(events: DataFrame) -> DataFrame:
    """``flag_events`` conformed to the anomaly table's schema."""
    return schemas.conform(flag_events(events), schemas.ANOMALY_EVENTS_SCHEMA)


def rule_hit_counts(events: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Per UTC day and rule: rows where it fires, where it fires first, and distinct players hit.

    Every day with any event gets one row per rule, zeros included.  The rules
    are unpivoted with ``stack`` after a map-side projection of booleans, so the
    single shuffle is keyed by (day, rule).
    """
    first = R.first_rule(rules)
    base = events.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("day"),
        "player_id",
        first.alias("first_rule"),
        *[r.fires().alias(f"hit_{i}") for i, r in enumerate(rules)],
    )
    stack_args = ", ".join(f"'{r.name}', hit_{i}" for i, r in enumerate(rules))
    long = base.selectExpr("day", "player_id", "first_rule", f"stack({len(rules)}, {stack_args}) AS (rule, hit)")
    return long.groupBy("day", "rule").agg(
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(F.col("first_rule") == F.col("rule")).alias("first_hits"),
        F.count_distinct(F.when(F.col("hit"), F.col("player_id"))).alias("players"),
    )


def rule_overlap(events: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Combinations of rules that fire together, with event and distinct player counts."""
    combo = events.where(F.col("event_time").isNotNull()).select(
        R.rule_combination(rules).alias("combination"), "player_id"
    )
    return (
        combo.where(F.col("combination").isNotNull())
        .groupBy("combination")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("player_id").alias("players"))
    )


def flagged_flag(rules: tuple[R.Rule, ...] = R.DEFAULT_RULES):
    """1 when any rule fires on the row, else 0 (for summing flagged rows)."""
    return F.when(R.is_anomalous(rules), F.lit(1)).otherwise(F.lit(0))


def session_rule_rates(events: DataFrame, rules: tuple[R.Rule, ...] = R.DEFAULT_RULES) -> DataFrame:
    """Per (player, client session): events and the share of them on which each rule fires.

    A steady share points at a tool that is always on; a burst inside few
    sessions points at one that is switched on and off.
    """
    base = events.where(
        F.col("player_id").isNotNull() & F.col("session_id").isNotNull() & F.col("event_time").isNotNull()
    )
    n = F.count(F.lit(1))
    return base.groupBy("player_id", "session_id").agg(
        n.alias("events"),
        *[(F.count_if(r.fires()) / n).alias(f"{r.name}_share") for r in rules],
        (F.count_if(R.is_anomalous(rules)) / n).alias("flagged_share"),
    )
