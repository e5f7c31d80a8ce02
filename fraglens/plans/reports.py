"""Report plans: each takes a session and a folder of exported tables and returns a DataFrame.

These are read-only: they scan the tables and compute, writing nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import detection, payloads, quality, reports, reviews, sessions, trends
from fraglens.operators.features import FEATURE_KEY, latest_version
from fraglens.plans import source as S
from fraglens.sources import messages as M

# ---------------------------------------------------------------- detection


def flag_events(spark: SparkSession, root: str) -> DataFrame:
    """Batch detection over the raw table: one evidence row per flagged event."""
    return detection.flag_events(S.raw_events(spark, root))


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and rule: every hit, first hits and players hit."""
    return detection.rule_hit_counts(S.raw_events(spark, root))


def session_rule_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per client session, the share of events on which each rule fires."""
    return detection.session_rule_rates(S.raw_events(spark, root))


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which rule combinations fire together."""
    return detection.rule_overlap(S.raw_events(spark, root))


# ---------------------------------------------------------------- top-k


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest raw events."""
    return reports.latest_events(S.raw_events(spark, root))


def latest_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest anomaly rows."""
    return reports.latest_anomalies(S.anomaly_events(spark, root))


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Twenty feature rows of the newest days, riskiest first."""
    return reports.latest_features(S.player_features(spark, root))


def top_risk(spark: SparkSession, root: str) -> DataFrame:
    """The ten riskiest stored player-days."""
    return reports.top_risk(S.player_features(spark, root))


def suspects(spark: SparkSession, root: str) -> DataFrame:
    """The five riskiest player-days for manual review."""
    return reports.suspects(S.player_features(spark, root))


def top_flagged_players(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most flagged players."""
    return reports.top_flagged_players(S.anomaly_events(spark, root))


# ---------------------------------------------------------------- summaries


def event_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the raw table."""
    return reports.event_summary(S.raw_events(spark, root))


def anomaly_daily_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Daily anomaly mix by type and severity."""
    return reports.anomaly_daily_breakdown(S.anomaly_events(spark, root))


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Players flagged on three or more days."""
    return reports.repeat_offenders(S.anomaly_events(spark, root))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per match."""
    return reports.match_summary(S.raw_events(spark, root))


def team_kill_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per match and team kill balance."""
    return reports.team_kill_balance(S.raw_events(spark, root))


def weapon_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per weapon usage and flagged share."""
    return reports.weapon_stats(S.raw_events(spark, root))


def region_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per region and client version mix."""
    return reports.region_version_mix(S.raw_events(spark, root))


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    """Daily players, sessions, events and first-time players."""
    return reports.daily_active_players(S.raw_events(spark, root))


def player_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history summary per player."""
    return reports.player_lifetime_stats(S.raw_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per client session."""
    return reports.session_summary(S.raw_events(spark, root))


def approx_daily_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per day."""
    return reports.approx_daily_players(S.raw_events(spark, root))


def reaction_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reaction-time percentiles per player."""
    return reports.reaction_time_quantiles(S.raw_events(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate receive-delay percentiles per day."""
    return reports.ingest_lag_quantiles(S.raw_events(spark, root))


# ---------------------------------------------------------------- quality


def column_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts per day and column of the raw table."""
    return quality.column_null_rates(S.raw_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once."""
    return quality.duplicate_event_report(S.raw_events(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival counts and worst delay per day."""
    return quality.late_arrival_profile(S.raw_events(spark, root))


def orphan_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rows without raw events of the same player and day."""
    return quality.orphan_anomalies(S.anomaly_events(spark, root), S.raw_events(spark, root))


def stale_feature_days(spark: SparkSession, root: str) -> DataFrame:
    """Stored player-days older than raw rows received for them."""
    return quality.stale_feature_days(S.player_features(spark, root), S.raw_events(spark, root))


def quarantine_daily_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined topic records per day and reason."""
    return quality.quarantine_daily_reasons(M.rejected_messages(S.topic_records(spark, root)))


def feature_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feature day, how far the stored features lag behind the raw data."""
    return quality.feature_freshness(S.player_features(spark, root), S.raw_events(spark, root))


def ingest_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Topic throughput per partition and minute."""
    return quality.ingest_rate_per_minute(S.telemetry_messages(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return quality.offset_gaps(S.telemetry_messages(spark, root))


def payload_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types that producers really send, with first and last use."""
    return payloads.payload_fields(M.drop_relanded(S.topic_records(spark, root)))


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid records whose key is missing or names another player."""
    return M.key_payload_mismatch(S.topic_records(spark, root))


# ---------------------------------------------------------------- sessions


def session_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running combat counters within each client session."""
    return sessions.session_running_totals(S.raw_events(spark, root))


def session_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Movement steps, implied speed and path length within each session."""
    return sessions.session_trajectory(S.raw_events(spark, root))


def kill_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest kill streak without dying per session."""
    return sessions.kill_streaks(S.raw_events(spark, root))


def gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Play sessions split by 30 minutes of inactivity."""
    return sessions.gap_sessions(S.raw_events(spark, root))


# ---------------------------------------------------------------- trends


def zscore_detection(spark: SparkSession, root: str) -> DataFrame:
    """Player-days whose accuracy jumps above the previous week."""
    return trends.zscore_detection(S.raw_events(spark, root))


def ewma_detection(spark: SparkSession, root: str) -> DataFrame:
    """Events whose accuracy jumps above the running EWMA."""
    return trends.ewma_detection(S.raw_events(spark, root))


def _collapsed_features(spark: SparkSession, root: str) -> DataFrame:
    return latest_version(S.player_features(spark, root), FEATURE_KEY)


def player_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Risk, its trailing week mean and day-over-day change."""
    return trends.player_risk_trend(_collapsed_features(spark, root))


def risk_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten riskiest players of each day."""
    return trends.risk_rank_daily(_collapsed_features(spark, root))


# ---------------------------------------------------------------- reviews


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Per review case, the player's newest daily features as known at the review."""
    return reviews.point_in_time_features(S.review_verdicts(spark, root), S.player_features(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Players with flags no review has seen yet, riskiest first."""
    return reviews.review_queue(S.anomaly_events(spark, root), S.player_features(spark, root), S.review_verdicts(spark, root))


def rule_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Flags, precision and recall of the five rules at five thresholds each."""
    return reviews.rule_threshold_sweep(S.raw_events(spark, root), S.review_verdicts(spark, root))


def account_link_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of accounts that share sessions, devices, or matches played from one network."""
    return reviews.account_link_clusters(S.client_logins(spark, root), S.raw_events(spark, root), S.review_verdicts(spark, root))


def flag_precision(spark: SparkSession, root: str) -> DataFrame:
    """Per rule and severity, verdicts of the cases that flags were attached to."""
    return reviews.flag_precision(S.anomaly_events(spark, root), S.case_flags(spark, root), S.review_verdicts(spark, root))


def evidence_clips(spark: SparkSession, root: str) -> DataFrame:
    """Events around flagged moments, cut into clips."""
    return reviews.evidence_clips(S.raw_events(spark, root))
