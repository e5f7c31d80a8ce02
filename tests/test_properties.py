"""Properties: rules against a plain-Python statement of them, late and repeated events in a stream,
totals that must agree, independence from input partitioning, and plan shapes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraglens.operators.detection import anomaly_rows, flag_events
from fraglens.operators.features import daily_features
from fraglens.operators.reports import top_risk
from fraglens.plans import source as S
from fraglens.sources.messages import TopicSource
from fraglens.sources.tables import Layout
from fraglens.streaming import ingest
from support import assert_same_rows

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
METRICS = "accuracy double, reaction_time_ms int, movement_speed double, headshot_ratio double, view_angle_change double"


def _gt(v, t):
    return v is not None and (math.isnan(v) or v > t)


def _expected(acc, rt, speed, hs, view):
    """The detection rules stated directly: strict comparisons, NULL never fires, NaN fires."""
    fired = [
        ("aimbot", "accuracy=", acc, "", _gt(acc, 0.85)),
        ("aimbot", "reaction_time=", rt, "ms", rt is not None and rt < 100),
        ("speedhack", "speed=", speed, "m/s", _gt(speed, 15)),
        ("aimbot", "headshot_ratio=", hs, "", _gt(hs, 0.6)),
        ("aimbot", "view_snap=", view, "deg", _gt(view, 90)),
    ]
    first = next((f for f in fired if f[4]), None)
    if first is None:
        return None
    kind, prefix, value, suffix, _ = first
    text = str(value) if isinstance(value, int) else ("NaN" if math.isnan(value) else None)
    if _gt(acc, 0.95) or _gt(speed, 30):
        sev = "critical"
    elif _gt(acc, 0.90) or _gt(speed, 20):
        sev = "high"
    else:
        sev = "medium"
    return kind, prefix, text, suffix, sev


EDGE_DOUBLES = [0.6, 0.85, 0.9, 0.95, 15.0, 20.0, 30.0, 90.0, float("nan"), None]
doubles = st.one_of(st.sampled_from(EDGE_DOUBLES), st.floats(min_value=-5, max_value=200, allow_nan=False))
ints = st.one_of(st.sampled_from([None, 99, 100, -1]), st.integers(min_value=-10, max_value=400))
rows = st.lists(st.tuples(doubles, ints, doubles, doubles, doubles), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_rules_match_their_plain_statement(spark, metric_rows):
    data = [(f"e{i}", dt.datetime(2024, 1, 1, 10), "p", "s", "m", *r) for i, r in enumerate(metric_rows)]
    df = spark.createDataFrame(
        data, f"event_id string, event_time timestamp, player_id string, session_id string, match_id string, {METRICS}"
    )
    got = {r["event_id"]: r for r in flag_events(df).collect()}
    for i, r in enumerate(metric_rows):
        exp = _expected(*r)
        row = got.get(f"e{i}")
        if exp is None:
            assert row is None
            continue
        kind, prefix, text, suffix, sev = exp
        assert (row["anomaly_type"], row["severity"]) == (kind, sev)
        assert row["anomaly_reason"].startswith(prefix) and row["anomaly_reason"].endswith(suffix)
        if text is not None:
            assert row["anomaly_reason"] == f"{prefix}{text}{suffix}"


def _record(offset: int, event_id: str, when: str, msg_time: dt.datetime):
    # A made-up event for the test.
    value = {"event_id": event_id, "event_time": when, "player_id": "player_x", "session_id": "s",
             "match_id": "m", "event_type": "player_action", "accuracy": 0.99}
    return (offset, 0, "game.telemetry.v2", b"player_x", json.dumps(value).encode(), msg_time)


def test_late_and_repeated_events_are_kept(spark, scratch):
    run = os.path.join(scratch, f"late-{uuid.uuid4().hex[:8]}")
    landing, layout = f"{run}/landing", Layout(f"{run}/warehouse")
    schema = "msg_offset long, topic_partition int, topic string, msg_key binary, msg_value binary, msg_time timestamp"
    t0 = dt.datetime(2024, 1, 2, 12, 5)
    batches = [
        [_record(1, "a", "2024-01-02T12:00:00Z", t0)],
        [_record(2, "b", "2024-01-02T12:01:00Z", t0 + dt.timedelta(minutes=1))],
        # Two hours and then two days late, and the first event sent again.
        [_record(3, "c", "2024-01-02T10:00:00Z", t0 + dt.timedelta(minutes=2)),
         _record(4, "d", "2023-12-31T23:00:00+0100", t0 + dt.timedelta(minutes=2)),
         _record(5, "a", "2024-01-02T12:00:00Z", t0 + dt.timedelta(minutes=3))],
    ]
    settings_ = ingest.StreamSettings(available_now=True)
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(landing)
        ingest.await_ingest(ingest.start_ingest(spark, TopicSource("files", landing), layout, settings_), replay=True)
    raw = ingest.raw_table(spark, layout)
    got = sorted((r["event_id"], r["event_date"].isoformat()) for r in raw.collect())
    assert got == [("a", "2024-01-02"), ("a", "2024-01-02"), ("b", "2024-01-02"), ("c", "2024-01-02"), ("d", "2023-12-31")]
    assert ingest.anomaly_table(spark, layout).count() == 5


def day(col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


def test_total_anomalies_sum_to_joinable_anomaly_rows(spark, sf001):
    raw, anomalies = S.raw_events(spark, sf001), S.anomaly_events(spark, sf001)
    total = daily_features(raw, anomalies, NOW).agg(F.sum("total_anomalies")).first()[0]
    keys = raw.where("player_id IS NOT NULL AND event_time IS NOT NULL").select("player_id", day("event_time").alias("d")).distinct()
    joinable = anomalies.where("player_id IS NOT NULL").select("player_id", day("event_time").alias("d")).join(keys, ["player_id", "d"])
    assert total == joinable.count()


def test_results_ignore_input_partitioning(spark, sf001):
    raw, anomalies = S.raw_events(spark, sf001), S.anomaly_events(spark, sf001)
    a = daily_features(raw, anomalies, NOW)
    b = daily_features(raw.repartition(17, "event_id"), anomalies.repartition(3), NOW)
    assert_same_rows(a.collect(), b.collect())
    assert_same_rows(anomaly_rows(raw).collect(), anomaly_rows(raw.repartition(11)).collect())


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    plan = top_risk(S.player_features(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_one_hot_session_spread_over_buckets(spark):
    # Generated rows: one player, one session, 20,000 events over about 28 hours.
    import random

    from fraglens.operators import sessions

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(20_000):
        t = base + dt.timedelta(seconds=5 * i)
        rows.append((f"e{i:05d}", t, t, "hot", "s1", rnd.choice([0, 0, 1]), rnd.choice([0, 0, 0, 1]),
                     rnd.choice([0, 1]), rnd.choice([0, 10]), float(i % 7), float(i % 5), 0.0))
    df = spark.createDataFrame(
        rows,
        "event_id string, event_time timestamp, event_received timestamp, player_id string, session_id string, "
        "kills int, deaths int, assists int, damage_dealt int, position_x double, position_y double, position_z double",
    )
    got = sessions.session_running_totals(df, bucket_seconds=600).orderBy("event_id").collect()
    run = 0
    for row, src in zip(got, rows):
        run += src[5]
        assert row["run_kills"] == run
    streak, best, streaks, in_streak = 0, 0, 0, False
    for src in rows:
        if src[6] > 0:
            in_streak, streak = False, 0
        else:
            if not in_streak:
                streaks, in_streak = streaks + 1, True
            streak += src[5]
            best = max(best, streak)
    ks = sessions.kill_streaks(df, bucket_seconds=600).first()
    assert (ks["best_streak_kills"], ks["streaks"]) == (best, streaks)
    path = sessions.session_trajectory(df, bucket_seconds=600).agg(F.max("path_length")).first()[0]
    expected = sum(math.dist(rows[i][9:12], rows[i - 1][9:12]) for i in range(1, len(rows)))
    assert path == pytest.approx(expected, rel=1e-9)


def test_hot_paths_run_without_python(spark, sf001):
    from fraglens.plans import reports

    names = ["flag_events", "session_running_totals", "session_trajectory", "kill_streaks", "gap_sessions",
             "ewma_detection", "rule_hit_counts", "match_summary", "column_null_rates", "offset_gaps"]
    for name in names:
        plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert marker not in plan, (name, marker)


@pytest.mark.parametrize("name", ["session_running_totals", "session_trajectory", "kill_streaks", "gap_sessions"])
def test_session_queries_read_the_raw_table_once(spark, sf001, name):
    from fraglens.plans import reports

    found = getattr(reports, name)(spark, sf001)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
