"""Revising a tier history with days in any order, and payload fields, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.operators import trends
from fraglens.plans import jobs, reports
from fraglens.plans import source as S
from support import assert_same_rows, data_dir


def _versions(rows) -> dict:
    """(player, first day) -> (tier, end, current), from all rows seen so far."""
    rank = lambda r: (r[2], r[3] is not None, r[3] is not None and r[3] != r[3], r[3] if r[3] is not None and r[3] == r[3] else 0)
    newest = {}
    for row in rows:
        if row[0] is not None and ((key := row[:2]) not in newest or rank(row) > rank(newest[key])):
            newest[key] = row
    tier = lambda s: "unknown" if s is None else "low" if s < 0 else "elevated" if s < 1 else "high"
    out = {}
    for player, days in groupby(sorted(newest), key=lambda k: k[0]):
        runs = [(name, next(run)[1]) for name, run in groupby(days, key=lambda k: tier(newest[k][3]))]
        for (name, start), end in zip(runs, [r[1] for r in runs[1:]] + [None]):
            out[player, start] = (name, end, end is None)
    return out


def test_days_in_any_order_give_the_whole_history(spark, scratch):
    rng, path = random.Random(8), os.path.join(scratch, f"tiers-{uuid.uuid4().hex[:8]}")
    day, scores = dt.date(2026, 2, 1), [None, -1.0, -0.5, 0.0, 0.9, 1.0, float("nan")]
    rows = [
        (rng.choice(["a", "b", "c", None]), day + dt.timedelta(rng.randrange(12)), dt.datetime(2026, 3, rng.randint(1, 4)), rng.choice(scores))
        for _ in range(120)
    ]
    before, seen = {}, []
    for part in (rows[:40], rows[40:45], rows[45:], rows[45:]):
        seen += part
        after = _versions(seen)
        changes = jobs.revise_tier_history(spark, spark.createDataFrame(part, trends.TIER_ROWS_SCHEMA), path).collect()
        want = set()
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            change = "added" if old is None else "removed" if new is None else "kept" if old == new else "changed"
            want.add((*key, *(new or old), change))
        assert {tuple(r) for r in changes} == want and len(changes) == len(want)
        before = after
    assert {r["change"] for r in changes} == {"kept"}


def test_failed_revision_leaves_the_history(spark, odd, scratch):
    path = os.path.join(scratch, f"tiers-{uuid.uuid4().hex[:8]}")
    features = S.player_features(spark, odd)
    early = F.dayofmonth("feature_date") % 2 == 0
    jobs.revise_tier_history(spark, features.where(early), path)
    read = lambda: jobs.read_version(spark, path, "history", trends.HISTORY_SCHEMA).collect()
    before = read()
    broken = features.withColumn("risk_score", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        jobs.revise_tier_history(spark, broken, path)
    assert_same_rows(read(), before)
    jobs.revise_tier_history(spark, features.where(~early), path)
    whole = trends.tier_versions(trends.newest_scores(features).select("player_id", "feature_date", trends.risk_tier().alias("risk_tier")))
    assert_same_rows(read(), whole.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_fields_match_a_plain_reading(spark, scale):
    records = {tuple(r[:3]): r for r in S.telemetry_messages(spark, data_dir(scale)).select("topic", "topic_partition", "msg_offset", "msg_value", "msg_time").collect()}
    kinds = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    want = {}
    for *_, value, at in records.values():
        try:
            payload = json.loads(bytes(value or b"").decode())
        except ValueError:
            continue
        for field, content in payload.items() if isinstance(payload, dict) else ():
            n, first, last = want.get((field, kinds[type(content)]), (0, at, at))
            want[field, kinds[type(content)]] = (n + 1, min(first, at), max(last, at))
    got = reports.payload_schema_profile(spark, data_dir(scale)).collect()
    assert_same_rows(got, [(*k, *v, k[0] in schemas.EVENT_FIELD_NAMES) for k, v in want.items()])


def test_numbers_are_told_apart_and_half_objects_left_out(spark):
    """Payloads made up for the test."""
    from fraglens.operators.payloads import json_object, payload_fields

    values = ['{"a":1,"b":1.0,"c":1e3,"d":NaN,"e":-5,"f":123456789012345678901234567890,"g":"1"}', '{"a":1} {"a":1}', '[{"a":1}]', "{'a':1}", '{"a":{"x":1,"x":2}}', None]
    rows = spark.createDataFrame([(v and bytearray(v.encode()), dt.datetime(2026, 3, 1)) for v in values], "msg_value binary, msg_time timestamp")
    got = {(r["field"], r["json_type"]): r["records"] for r in payload_fields(rows).collect()}
    number = {"a": "integer", "b": "decimal", "c": "decimal", "d": "decimal", "e": "integer", "f": "integer", "g": "string"}
    assert got == {k: 1 for k in number.items()} | {("a", "object"): 1}
    assert json_object(b'{"a":"\xff"}') == {} and json_object(b"[" * 100_000) == {}
