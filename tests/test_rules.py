"""Rule detection on hand-computed cases: thresholds, priority, NULLs, NaN and severity."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fraglens.functions import rules as R
from fraglens.operators.detection import flag_events, rule_hit_counts, rule_overlap

METRICS = "accuracy double, reaction_time_ms int, movement_speed double, headshot_ratio double, view_angle_change double"

# (case, accuracy, reaction, speed, headshot, view, type, severity, reason); None means not flagged.
CASES = [
    ("honest", 0.35, 245, 5.2, 0.15, 10.0, None, None, None),
    ("on every threshold", 0.85, 100, 15.0, 0.6, 90.0, None, None, None),
    ("all null", None, None, None, None, None, None, None, None),
    ("accuracy high edge", 0.90, 250, 5.0, 0.15, 10.0, "aimbot", "medium", "accuracy=0.9000"),
    ("accuracy critical edge", 0.95, 250, 5.0, 0.15, 10.0, "aimbot", "high", "accuracy=0.9500"),
    ("accuracy critical", 0.96, 250, 5.0, 0.15, 10.0, "aimbot", "critical", "accuracy=0.9600"),
    ("reaction, accuracy missing", None, 99, 5.0, 0.15, 10.0, "aimbot", "medium", "reaction_time=99ms"),
    ("speed high edge", 0.3, 250, 20.0, 0.15, 10.0, "speedhack", "medium", "speed=20.0000m/s"),
    ("speed critical edge", 0.3, 250, 30.0, 0.15, 10.0, "speedhack", "high", "speed=30.0000m/s"),
    ("speed outranks headshots", 0.3, 250, 31.0, 0.9, 10.0, "speedhack", "critical", "speed=31.0000m/s"),
    ("reaction names, speed grades", 0.3, 80, 35.0, 0.15, 10.0, "aimbot", "critical", "reaction_time=80ms"),
    ("headshots outrank view", 0.3, 250, 5.0, 0.61, 120.0, "aimbot", "medium", "headshot_ratio=0.6100"),
    ("view only", 0.3, 250, 5.0, 0.15, 91.0, "aimbot", "medium", "view_snap=91.0000deg"),
    ("several rules", 0.92, 85, 25.3, 0.15, 10.0, "aimbot", "high", "accuracy=0.9200"),
    ("NaN accuracy fires", math.nan, 250, 5.0, 0.15, 10.0, "aimbot", "critical", "accuracy=NaN"),
    ("half up", 0.91235, 250, 5.0, 0.15, 10.0, "aimbot", "high", "accuracy=0.9124"),
]


@pytest.fixture(scope="module")
def case_events(spark):
    rows = [
        (f"e{i}", dt.datetime(2024, 1, 1, 10, 0, i), "p1", "s1", "m1", *c[1:6])
        for i, c in enumerate(CASES)
    ]
    return spark.createDataFrame(
        rows, f"event_id string, event_time timestamp, player_id string, session_id string, match_id string, {METRICS}"
    )


def test_rule_cases(case_events):
    got = {r["event_id"]: r for r in flag_events(case_events).collect()}
    for i, case in enumerate(CASES):
        name, *_, kind, sev, reason = case
        row = got.get(f"e{i}")
        if kind is None:
            assert row is None, name
        else:
            assert row is not None, name
            assert (row["anomaly_type"], row["severity"], row["anomaly_reason"]) == (kind, sev, reason), name


def test_flag_events_skips_null_time_and_keeps_evidence(spark):
    df = spark.createDataFrame(
        [("a", None, "p", "s", "m", 0.99, 50, 40.0, 0.9, 120.0), ("b", dt.datetime(2024, 1, 1, 23, 59, 59), "p", "s", "m", 0.99, 50, 40.0, 0.9, 120.0)],
        f"event_id string, event_time timestamp, player_id string, session_id string, match_id string, {METRICS}",
    )
    rows = flag_events(df).collect()
    assert [r["event_id"] for r in rows] == ["b"]
    r = rows[0]
    assert r["event_date"] == dt.date(2024, 1, 1)
    assert (r["original_accuracy"], r["original_reaction_time_ms"], r["original_movement_speed"]) == (0.99, 50, 40.0)


def test_first_hits_sum_to_flagged_rows(case_events):
    counts = rule_hit_counts(case_events).collect()
    assert len(counts) == 5
    flagged = sum(1 for c in CASES if c[6] is not None)
    assert sum(r["first_hits"] for r in counts) == flagged
    overlap = rule_overlap(case_events).collect()
    assert sum(r["events"] for r in overlap) == flagged
    combos = {r["combination"] for r in overlap}
    assert "accuracy+reaction_time+speed" in combos


def test_severity_rank_round_trip(spark):
    df = spark.createDataFrame([("critical",), ("high",), ("medium",)], "s string")
    out = df.select(R.severity_label(R.severity_rank("s")).alias("x")).collect()
    assert [r["x"] for r in out] == ["critical", "high", "medium"]


def test_detection_has_no_shuffle(case_events):
    plan = flag_events(case_events)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_custom_rules_are_parameters(case_events):
    strict = (R.Rule("accuracy", "accuracy", ">", 0.5, "aimbot", "accuracy="),)
    rows = flag_events(case_events, rules=strict).where(F.col("event_id") == "e0").collect()
    assert len(rows) == 0
    rows = flag_events(case_events, rules=strict).collect()
    assert all(r["anomaly_type"] == "aimbot" for r in rows)
