"""Daily features: a hand-computed case, the daily job's partition handling, backfill, upsert and drift."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck_for
from fraglens import schemas
from fraglens.operators.detection import anomaly_rows
from fraglens.operators.features import FEATURE_KEY, daily_features, latest_version
from fraglens.plans import jobs, warehouse
from fraglens.plans import source as S
from fraglens.sources.tables import read_parquet_folder

NOW = dt.datetime(2024, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
EVENT_COLS = (
    "event_id string, event_time timestamp, event_received timestamp, player_id string, session_id string, "
    "match_id string, kills int, deaths int, assists int, accuracy double, reaction_time_ms int, "
    "movement_speed double, headshot_ratio double, view_angle_change double"
)


def _t(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def case_raw(spark):
    rows = [
        ("a1", _t(2024, 1, 1, 10), _t(2024, 1, 1, 10), "a", "s1", "m1", 1, 0, 0, 0.9, 100, 5.0, 0.5, 10.0),
        ("a2", _t(2024, 1, 1, 23, 59, 59), _t(2024, 1, 2), "a", "s2", "m1", 2, 1, 1, 0.5, 200, 25.0, 0.3, 10.0),
        ("a3", _t(2024, 1, 2, 0, 0, 0), _t(2024, 1, 2), "a", "s2", "m1", 1, 0, 0, None, 250, 5.0, 0.1, 10.0),
        ("b1", _t(2024, 1, 1, 12), _t(2024, 1, 1, 12), "b", "s3", "m1", 0, 0, 2, 0.3, 250, 5.0, 0.1, 10.0),
    ]
    return spark.createDataFrame(rows, EVENT_COLS)


def test_feature_case(case_raw):
    anomalies = anomaly_rows(case_raw)
    got = {(r["feature_date"], r["player_id"]): r for r in daily_features(case_raw, anomalies, NOW).collect()}
    a1 = got[(dt.date(2024, 1, 1), "a")]
    assert (a1["total_sessions"], a1["total_matches"], a1["total_events"]) == (2, 1, 2)
    assert a1["kd_ratio"] == 1.5 and a1["total_anomalies"] == 2
    assert a1["anomaly_types"] == ["aimbot", "speedhack"]
    assert a1["risk_score"] == pytest.approx(1.05)
    b1 = got[(dt.date(2024, 1, 1), "b")]
    assert (b1["kd_ratio"], b1["total_anomalies"], b1["anomaly_types"]) == (0.0, 0, [])
    assert b1["risk_score"] == pytest.approx(-0.45)
    a2 = got[(dt.date(2024, 1, 2), "a")]
    assert a2["kd_ratio"] == 1.0 and a2["total_anomalies"] == 0 and a2["risk_score"] is None
    assert a2["last_updated"] == NOW.replace(tzinfo=None)
    built = daily_features(case_raw, anomalies, NOW).schema
    assert [(f.name, f.dataType) for f in built] == [(f.name, f.dataType) for f in schemas.PLAYER_FEATURES_SCHEMA]


def test_kd_ratio_null_on_zero_divisor(spark):
    raw = spark.createDataFrame(
        [("x", _t(2024, 1, 1), _t(2024, 1, 1), "p", "s", "m", 3, -1, 0, 0.3, 200, 5.0, 0.1, 1.0)], EVENT_COLS
    )
    row = daily_features(raw, anomaly_rows(raw), NOW).first()
    assert row["kd_ratio"] is None and row["total_deaths"] == -1


def test_daily_run_replaces_one_day_only(spark, scratch, case_raw):
    path = os.path.join(scratch, f"features-{uuid.uuid4().hex[:8]}")
    anomalies = anomaly_rows(case_raw)
    assert jobs.run_daily(spark, case_raw, anomalies, path, "2024-01-01", NOW) == 2
    assert jobs.run_daily(spark, case_raw, anomalies, path, dt.date(2024, 1, 2), NOW) == 1
    later = NOW + dt.timedelta(days=1)
    assert jobs.run_daily(spark, case_raw, anomalies, path, dt.date(2024, 1, 1), later) == 2
    table = read_parquet_folder(spark, path, schemas.PLAYER_FEATURES_SCHEMA).collect()
    assert len(table) == 3
    stamps = {(r["feature_date"], r["player_id"]): r["last_updated"] for r in table}
    assert stamps[(dt.date(2024, 1, 2), "a")] == NOW.replace(tzinfo=None)
    assert stamps[(dt.date(2024, 1, 1), "a")] == later.replace(tzinfo=None)
    # An empty day writes nothing and leaves the table as it was.
    assert jobs.run_daily(spark, case_raw, anomalies, path, dt.date(2024, 3, 1), NOW) == 0
    assert read_parquet_folder(spark, path, schemas.PLAYER_FEATURES_SCHEMA).count() == 3


def test_backfill_uses_the_same_day_for_anomalies(spark, case_raw):
    # Anomalies of a backfilled day join that day, not yesterday.
    day = jobs.build_day(case_raw, anomaly_rows(case_raw), dt.date(2024, 1, 1), NOW)
    assert {r["player_id"]: r["total_anomalies"] for r in day.collect()} == {"a": 2, "b": 0}


def test_daily_features_day_matches_reference(spark, sf001):
    got = warehouse.daily_features(spark, sf001, dt.date(2026, 2, 14)).drop("last_updated")
    raw = S.raw_events(spark, sf001)
    anomalies = S.anomaly_events(spark, sf001)
    expected = daily_features(raw, anomalies, NOW).where(F.col("feature_date") == dt.date(2026, 2, 14)).drop("last_updated")
    assert_same_rows(got.collect(), expected.collect())
    sql = """
      SELECT player_id, COUNT(DISTINCT session_id), COUNT(DISTINCT match_id), COUNT(event_id), SUM(kills),
             AVG(accuracy), MAX(accuracy), MIN(reaction_time_ms)
      FROM raw_events
      WHERE player_id IS NOT NULL AND CAST(timezone('UTC', event_time) AS DATE) = DATE '2026-02-14'
      GROUP BY player_id"""
    ref = duck_for(sf001).execute(sql).fetchall()
    mine = got.select("player_id", "total_sessions", "total_matches", "total_events", "total_kills",
                      "avg_accuracy", "max_accuracy", "min_reaction_time_ms").collect()
    assert_same_rows(mine, ref)


def test_backfill_keeps_days_without_raw_rows(spark, sf001):
    table = warehouse.features_backfill(spark, sf001)
    stored = S.player_features(spark, sf001)
    raw_days = {r[0] for r in S.raw_events(spark, sf001).select(F.to_date("event_time")).distinct().collect() if r[0]}
    kept = stored.where(~F.col("feature_date").isin(list(raw_days)))
    got_kept = table.where(~F.col("feature_date").isin(list(raw_days)))
    assert_same_rows(got_kept.collect(), kept.collect())
    rebuilt = daily_features(S.raw_events(spark, sf001), S.anomaly_events(spark, sf001), NOW)
    assert_same_rows(
        table.where(F.col("feature_date").isin(list(raw_days))).drop("last_updated").collect(),
        rebuilt.drop("last_updated").collect(),
    )


def test_upsert_replaces_matching_keys_and_keeps_the_rest(spark, sf001):
    table = warehouse.features_upsert(spark, sf001)
    assert table.groupBy(*FEATURE_KEY).count().where("count > 1").count() == 0
    rebuilt = daily_features(S.raw_events(spark, sf001), S.anomaly_events(spark, sf001), NOW)
    stored = latest_version(S.player_features(spark, sf001), FEATURE_KEY)
    kept = stored.join(rebuilt.select(*FEATURE_KEY), FEATURE_KEY, "left_anti")
    expected = kept.drop("last_updated").unionByName(rebuilt.drop("last_updated"))
    assert_same_rows(table.drop("last_updated").collect(), expected.collect())


def test_drift_statuses(spark, sf001):
    drift = warehouse.features_drift(spark, sf001)
    statuses = {r[0] for r in drift.select("status").distinct().collect()}
    assert statuses <= {"new", "gone", "changed"}
    new_rows = drift.where("status = 'new'")
    assert new_rows.where("stored_events IS NOT NULL OR new_events IS NULL").count() == 0
    gone = drift.where("status = 'gone'")
    assert gone.where("new_events IS NOT NULL OR stored_events IS NULL").count() == 0


def test_feature_scan_prunes_columns(spark, sf001):
    plan = daily_features(S.raw_events(spark, sf001), S.anomaly_events(spark, sf001), NOW)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "position_x" not in text and "client_version" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_backfill_empties_a_day_whose_raw_rows_have_no_player(spark, scratch, case_raw):
    path = os.path.join(scratch, f"features-{uuid.uuid4().hex[:8]}")
    anomalies = anomaly_rows(case_raw)
    jobs.backfill_features(case_raw, anomalies, path, NOW)
    # Day 2024-01-02 now only has a row without a player: its stored rows must disappear.
    anonymous = case_raw.withColumn(
        "player_id", F.when(F.col("event_time") >= F.lit(dt.datetime(2024, 1, 2)), F.lit(None)).otherwise(F.col("player_id"))
    )
    jobs.backfill_features(anonymous, anomaly_rows(anonymous), path, NOW)
    table = read_parquet_folder(spark, path, schemas.PLAYER_FEATURES_SCHEMA)
    assert sorted(r["feature_date"].isoformat() for r in table.collect()) == ["2024-01-01", "2024-01-01"]


def test_raw_dedup_rewrites_its_own_table(spark, scratch, sf001):
    path = os.path.join(scratch, f"raw-{uuid.uuid4().hex[:8]}")
    raw = S.raw_events(spark, sf001)
    raw.write.partitionBy("event_date").parquet(path)
    table = read_parquet_folder(spark, path, schemas.RAW_EVENTS_SCHEMA)
    out = jobs.rebuild_deduplicated_raw(spark, table, path, in_place=True)
    assert out.count() == raw.where("event_id IS NOT NULL").select("event_id").distinct().count()
