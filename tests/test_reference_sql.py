"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck_for
from fraglens.operators import reference_sql
from fraglens.plans import reports, stages, warehouse

# (plan, reference SQL file, whether the row order is part of the result)
# For dedup_raw_events any copy may win a tie on receive time, so only the
# kept (event_id, event_received) pairs are compared; test_dedup checks the rest.
COMPARED_COLUMNS = {"dedup_raw_events": ["event_id", "event_received"]}
# The odd tables repeat (time, id, receive time) with different content, so the
# order of those rows is open and only the rows themselves are compared.
ODD_COMPARED_COLUMNS = {"session_trajectory": ["event_id", "event_time", "player_id", "session_id"]}
CASES = {
    "flag_events": (reports.flag_events, "flagged_events", False),
    "event_summary": (reports.event_summary, "event_summary", False),
    "latest_events": (reports.latest_events, "latest_events", True),
    "latest_anomalies": (reports.latest_anomalies, "latest_anomalies", True),
    "latest_features": (reports.latest_features, "latest_features", True),
    "top_risk": (reports.top_risk, "top_risk", True),
    "suspects": (reports.suspects, "suspects", True),
    "anomaly_daily_breakdown": (reports.anomaly_daily_breakdown, "anomaly_daily_breakdown", False),
    "rule_hit_counts": (reports.rule_hit_counts, "rule_hit_counts", False),
    "rule_overlap": (reports.rule_overlap, "rule_overlap", False),
    "match_summary": (reports.match_summary, "match_summary", False),
    "team_kill_balance": (reports.team_kill_balance, "team_kill_balance", False),
    "weapon_stats": (reports.weapon_stats, "weapon_stats", False),
    "region_version_mix": (reports.region_version_mix, "region_version_mix", False),
    "daily_active_players": (reports.daily_active_players, "daily_active_players", False),
    "repeat_offenders": (reports.repeat_offenders, "repeat_offenders", False),
    "top_flagged_players": (reports.top_flagged_players, "top_flagged_players", True),
    "player_lifetime_stats": (reports.player_lifetime_stats, "player_lifetime_stats", False),
    "session_summary": (reports.session_summary, "session_summary", False),
    "column_null_rates": (reports.column_null_rates, "column_null_rates", False),
    "duplicate_event_report": (reports.duplicate_event_report, "duplicate_event_report", False),
    "late_arrival_profile": (reports.late_arrival_profile, "late_arrival_profile", False),
    "orphan_anomalies": (reports.orphan_anomalies, "orphan_anomalies", False),
    "stale_feature_days": (reports.stale_feature_days, "stale_feature_days", False),
    "ingest_rate_per_minute": (reports.ingest_rate_per_minute, "ingest_rate_per_minute", False),
    "offset_gaps": (reports.offset_gaps, "offset_gaps", False),
    "dedup_anomaly_events": (warehouse.dedup_anomaly_events, "anomaly_row_copies", False),
    "dedup_raw_events": (warehouse.dedup_raw_events, "first_received_events", False),
    "zscore_detection": (reports.zscore_detection, "zscore_jumps", False),
    "player_risk_trend": (reports.player_risk_trend, "risk_trend", False),
    "risk_rank_daily": (reports.risk_rank_daily, "daily_risk_ranking", False),
    "gap_sessions": (reports.gap_sessions, "inactivity_sessions", False),
    "kill_streaks": (reports.kill_streaks, "session_kill_streaks", False),
    "session_running_totals": (reports.session_running_totals, "session_running_sums", False),
    "session_trajectory": (reports.session_trajectory, "session_movement", False),
    "risk_score_calibration": (warehouse.risk_score_calibration, "risk_calibration", False),
    "rule_precision_by_verdict": (warehouse.rule_precision_by_verdict, "rule_verdict_alignment", False),
    "player_day_stats": (stages.player_day_stats, "player_day_aggregates", False),
    "anomaly_counts": (stages.anomaly_counts, "player_day_anomalies", False),
    "features_with_anomalies": (stages.features_with_anomalies, "player_day_aggregates_with_anomalies", False),
    "session_rule_rates": (reports.session_rule_rates, "session_rule_rates", False),
    "feature_freshness": (reports.feature_freshness, "feature_freshness", False),
    "point_in_time_features": (reports.point_in_time_features, "features_known_at_review", False),
    "flag_precision": (reports.flag_precision, "flag_verdicts", False),
    "evidence_clips": (reports.evidence_clips, "flagged_moments", False),
    "review_queue": (reports.review_queue, "open_flags_by_risk", False),
    "rule_threshold_sweep": (reports.rule_threshold_sweep, "thresholds_by_verdict", False),
    "verdict_lead_time": (warehouse.verdict_lead_time, "verdict_lead_time", False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    plan, sql_name, ordered = CASES[name]
    df = plan(spark, folder)
    sql = reference_sql(sql_name)
    cols = COMPARED_COLUMNS.get(name)
    if folder.endswith("odd"):
        cols = ODD_COMPARED_COLUMNS.get(name, cols)
    if cols:
        df = df.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, ordered)
