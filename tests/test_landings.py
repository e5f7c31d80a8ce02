"""Records count once over all deliveries, and batches are appended once."""

from __future__ import annotations

import os
import random
import uuid

import pytest

from fraglens.sources import landings
from fraglens.sources.append import append_once, forget

SCHEMA = "topic string, topic_partition int, msg_offset long, msg_value string"


@pytest.mark.parametrize("bits", [3, 20])
def test_deliveries_in_any_order_count_once(spark, monkeypatch, bits):
    monkeypatch.setattr(landings, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    keys = [("t", p, o) for p in range(2) for o in range(60) if o % 17]
    rng.shuffle(keys)
    seen, known = None, set()
    for turn in range(4):
        part = keys[turn * 25 : turn * 25 + 40] + rng.choices(keys, k=10)
        messages = spark.createDataFrame([(*k, f"{k}") for k in part], SCHEMA)
        new = landings.first_landings(messages, landings.relanded(messages, seen)).collect()
        assert sorted(tuple(r)[:3] for r in new) == sorted(set(part) - known)
        known |= set(part)
        ranges = landings.seen_ranges(messages, seen).collect()
        covered = [(r["topic"], r["topic_partition"], o) for r in ranges for o in range(r["first_offset"], r["last_offset"] + 1)]
        assert sorted(covered) == sorted(known)
        seen = spark.createDataFrame(ranges, landings.RANGES_SCHEMA)
    gaps = sum(1 for t, p, o in known if (t, p, o - 1) not in known)
    blocks = len({(p, o >> bits) for _, p, o in known})
    assert seen.count() <= gaps + blocks


def test_search_for_repeats_reads_keys_only(spark, sf001):
    from fraglens.plans import source as S

    plan = landings.relanded(S.telemetry_messages(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "msg_offset" in plan and "msg_value" not in plan


def test_interrupted_append_moves_only_what_is_left(spark, scratch):
    table, staging = (os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}") for name in ("table", "staging"))
    rows = spark.range(100).selectExpr("id", "id % 5 AS day")
    append_once(rows, table, staging, "day")
    append_once(rows, table, staging, "day")
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == list(range(100))
    # As if the job had ended before one day was moved.
    os.rename(os.path.join(table, "day=3"), os.path.join(staging, "day=3"))
    append_once(rows, table, staging, "day")
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == list(range(100))
    forget(spark, staging)
    append_once(rows.limit(0), table, staging, "day")
    assert spark.read.parquet(table).count() == 100
