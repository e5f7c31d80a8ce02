"""Queries without a SQL statement of their result, checked by brute force, laws and error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from support import assert_same_rows, duck_for
from fraglens.operators import trends
from fraglens.operators.features import FEATURE_KEY, latest_version
from fraglens.plans import reports, warehouse
from fraglens.plans import source as S
from fraglens.sources.messages import decode_messages


def test_ewma_matches_a_sequential_scan(spark, sf001):
    got = reports.ewma_detection(spark, sf001).collect()
    rows = (
        S.raw_events(spark, sf001)
        .where("player_id IS NOT NULL AND event_time IS NOT NULL AND accuracy IS NOT NULL AND NOT isnan(accuracy)")
        .select("event_id", "event_time", "event_received", "player_id", "accuracy")
        .collect()
    )
    by_player = defaultdict(list)
    for r in rows:
        by_player[r["player_id"]].append(r)
    expected = []
    for player, rs in by_player.items():
        rs.sort(key=lambda r: (r["event_time"], r["event_id"] is None, r["event_id"] or "", r["event_received"]))
        ewma = rs[0]["accuracy"]
        for r in rs[1:]:
            if r["accuracy"] - ewma > 0.3:
                expected.append((r["event_id"], r["event_time"], player, r["accuracy"], ewma))
            ewma = 0.2 * r["accuracy"] + 0.8 * ewma
    got_keys = sorted((g["event_id"], g["event_time"], g["player_id"]) for g in got)
    assert got_keys == sorted(e[:3] for e in expected)
    mine = sorted((g["event_id"], g["event_time"], g["prev_ewma"]) for g in got)
    theirs = sorted((e[0], e[1], e[4]) for e in expected)
    for a, b in zip(mine, theirs):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], rel=1e-9)


def test_ewma_splits_long_histories_exactly(spark):
    # Generated accuracies over several hours so the scan crosses many buckets.
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"e{i:05d}", base + dt.timedelta(seconds=7 * i), base + dt.timedelta(seconds=7 * i + 1), "p",
             rnd.choice([0.2, 0.3, 0.35, 0.9, 0.95])) for i in range(3000)]
    df = spark.createDataFrame(rows, "event_id string, event_time timestamp, event_received timestamp, player_id string, accuracy double")
    fine = trends.ewma_detection(df, bucket_seconds=600).orderBy("event_id").collect()
    coarse = trends.ewma_detection(df, bucket_seconds=86_400 * 10).orderBy("event_id").collect()
    assert [r["event_id"] for r in fine] == [r["event_id"] for r in coarse]
    for a, b in zip(fine, coarse):
        assert a["prev_ewma"] == pytest.approx(b["prev_ewma"], rel=1e-12)


def test_running_sums_do_not_depend_on_bucket_width(spark, sf001):
    from fraglens.operators import sessions

    raw = S.raw_events(spark, sf001)
    a = sessions.session_running_totals(raw, bucket_seconds=60).exceptAll(sessions.session_running_totals(raw, bucket_seconds=10**9))
    assert a.count() == 0
    b = sessions.kill_streaks(raw, bucket_seconds=60).exceptAll(sessions.kill_streaks(raw, bucket_seconds=10**9))
    assert b.count() == 0
    assert_same_rows(
        sessions.session_trajectory(raw, bucket_seconds=60).collect(),
        sessions.session_trajectory(raw, bucket_seconds=10**9).collect(),
    )
    assert_same_rows(
        sessions.gap_sessions(raw, bucket_seconds=60).collect(),
        sessions.gap_sessions(raw, bucket_seconds=10**9).collect(),
    )


def test_approx_daily_players_within_five_percent(spark, sf001):
    got = {r["day"]: r for r in reports.approx_daily_players(spark, sf001).collect()}
    exact = duck_for(sf001).execute(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), COUNT(*), COUNT(DISTINCT player_id) FROM raw_events "
        "WHERE event_time IS NOT NULL AND player_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for day, events, players in exact:
        assert got[day]["events"] == events
        assert abs(got[day]["players_estimate"] - players) <= 0.05 * players


def _rank_ok(values: list, q: float, got) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_reaction_quantiles_within_rank_error(spark, sf001):
    got = reports.reaction_time_quantiles(spark, sf001).collect()
    rows = S.raw_events(spark, sf001).where("player_id IS NOT NULL AND reaction_time_ms IS NOT NULL").select(
        "player_id", "reaction_time_ms").collect()
    values = defaultdict(list)
    for r in rows:
        values[r[0]].append(r[1])
    assert len(got) == len(values)
    for g in got:
        vs = values[g["player_id"]]
        assert g["samples"] == len(vs)
        assert g["p05"] <= g["p50"] <= g["p95"]
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vs, q, g[col]), (g["player_id"], col)


def test_ingest_lag_quantiles_within_rank_error(spark, sf001):
    got = reports.ingest_lag_quantiles(spark, sf001).collect()
    rows = S.raw_events(spark, sf001).where("event_time IS NOT NULL").select(
        F.to_date("event_time").alias("d"),
        ((F.unix_micros("event_received") - F.unix_micros("event_time")) / 1e6).alias("delay")).collect()
    values = defaultdict(list)
    for r in rows:
        values[r[0]].append(r[1])
    for g in got:
        vs = values[g["day"]]
        assert g["events"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vs, q, g[col]), (g["day"], col)


def test_tier_history_tiles_and_merges(spark, sf001):
    history = warehouse.player_profile_scd2(spark, sf001).collect()
    per_player = defaultdict(list)
    for h in history:
        per_player[h["player_id"]].append(h)
    for player, versions in per_player.items():
        versions.sort(key=lambda v: v["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["risk_tier"] != b["risk_tier"]
            assert not a["is_current"]
        assert versions[-1]["is_current"] and versions[-1]["valid_to"] is None
    # Merging the second half of the days into the history of the first half equals one build.
    obs = trends.tier_observations(latest_version(S.player_features(spark, sf001), FEATURE_KEY))
    cut = dt.date(2026, 2, 10)
    first = trends.tier_versions(obs.where(F.col("feature_date") < cut))
    merged = trends.merge_tier_history(first, obs.where(F.col("feature_date") >= cut))
    whole = trends.tier_versions(obs)
    assert merged.exceptAll(whole.select(*merged.columns)).count() == 0
    assert whole.select(*merged.columns).exceptAll(merged).count() == 0


def test_clusters_are_a_kmeans_fixed_point(spark, sf001):
    got = warehouse.behaviour_clusters(spark, sf001)
    feats = latest_version(S.player_features(spark, sf001), FEATURE_KEY)
    cols = ["avg_accuracy", "avg_reaction_time_ms", "avg_movement_speed", "avg_headshot_ratio"]
    usable = feats
    for c in cols:
        usable = usable.where(F.col(c).isNotNull() & ~F.isnan(c))
    stats = usable.agg(*[F.avg(c).alias("m" + c) for c in cols], *[F.stddev_pop(c).alias("s" + c) for c in cols]).first()
    z = usable.select(*FEATURE_KEY, *[((F.col(c) - stats["m" + c]) / stats["s" + c]).alias(c) for c in cols])
    joined = z.join(got, FEATURE_KEY).collect()
    assert len(joined) == usable.count() == got.count()
    members = defaultdict(list)
    for r in joined:
        members[r["cluster"]].append([r[c] for c in cols])
    assert sorted(members) == [0, 1, 2, 3]
    centres = {k: [sum(v[i] for v in vs) / len(vs) for i in range(4)] for k, vs in members.items()}
    for r in joined:
        vec = [r[c] for c in cols]
        dists = {k: math.dist(vec, c) for k, c in centres.items()}
        assert r["distance"] == pytest.approx(dists[r["cluster"]], abs=1e-9)
        assert dists[r["cluster"]] <= min(dists.values()) + 1e-9


def test_classifier_learns_something(spark, sf001):
    metrics = {r["metric"]: r["value"] for r in warehouse.cheat_classifier(spark, sf001).collect()}
    assert metrics["train_rows"] > 0 and metrics["test_rows"] > 0
    assert 0.0 <= metrics["test_auc"] <= 1.0
    scored = warehouse.cheat_model_scoring(spark, sf001)
    assert scored.where("cheat_probability < 0 OR cheat_probability > 1").count() == 0
    assert scored.count() == latest_version(S.player_features(spark, sf001), FEATURE_KEY).count()


def test_classifier_works_in_a_session_that_observed_a_query(spark, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = warehouse.cheat_model_scoring(spark, sf001)
    assert scored.where("cheat_probability BETWEEN 0 AND 1").count() == latest_version(S.player_features(spark, sf001), FEATURE_KEY).count()


def test_key_payload_mismatch_brute_force(spark, sf001):
    got = {(r["topic_partition"], r["msg_offset"]): r for r in reports.key_payload_mismatch(spark, sf001).collect()}
    decoded = decode_messages(S.telemetry_messages(spark, sf001)).where("reject_reason IS NULL")
    valid = {(r["topic_partition"], r["msg_offset"]) for r in decoded.select("topic_partition", "msg_offset").collect()}
    expected = {}
    for r in S.telemetry_messages(spark, sf001).collect():
        k = (r["topic_partition"], r["msg_offset"])
        if k not in valid:
            continue
        payload = json.loads(bytes(r["msg_value"]).decode("utf-8"))
        key = None if r["msg_key"] is None else bytes(r["msg_key"]).decode("utf-8", errors="replace")
        if key is None or key != payload["player_id"]:
            expected[k] = (key, payload["player_id"])
    assert {k: (v["key_text"], v["player_id"]) for k, v in got.items()} == expected
