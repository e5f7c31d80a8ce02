"""Record validity checked against an independent Python reading of every landed record."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from support import data_dir
from fraglens import schemas
from fraglens.plans import source as S
from fraglens.sources import messages as M

SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$")
INT_FIELDS = {n for n, t in schemas.EVENT_FIELDS if t.typeName() == "integer"}
DOUBLE_FIELDS = {n for n, t in schemas.EVENT_FIELDS if t.typeName() == "double"}
BOOL_FIELDS = {n for n, t in schemas.EVENT_FIELDS if t.typeName() == "boolean"}


def _fits(name, value) -> bool:
    if value is None:
        return True
    if name in INT_FIELDS:
        return isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
    if name in DOUBLE_FIELDS:
        return (isinstance(value, (int, float)) and not isinstance(value, bool)) or value in ("NaN", "Infinity", "-Infinity")
    if name in BOOL_FIELDS:
        return isinstance(value, bool)
    return True  # text fields take any JSON value as its text


def _valid_time(text: str) -> bool:
    if not SHAPE.match(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def reason_of(value: bytes | None) -> str | None:
    if value is None:
        return "malformed_json"
    try:
        text = value.decode("utf-8")
        payload = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if not isinstance(payload, dict):
        return "malformed_json"
    if not all(_fits(n, payload.get(n)) for n in schemas.EVENT_FIELD_NAMES):
        return "malformed_json"
    if any(payload.get(n) is None for n in schemas.REQUIRED_FIELDS):
        return "missing_field"
    if not isinstance(payload["event_time"], str) or not _valid_time(payload["event_time"]):
        return "bad_event_time"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reasons_match_an_independent_reading(spark, scale):
    messages = S.telemetry_messages(spark, data_dir(scale))
    got = {
        (r["topic_partition"], r["msg_offset"]): r["reject_reason"]
        for r in M.decode_messages(M.drop_relanded(messages)).select("topic_partition", "msg_offset", "reject_reason").collect()
    }
    expected = {}
    for r in messages.select("topic_partition", "msg_offset", "msg_value").collect():
        expected[(r[0], r[1])] = reason_of(None if r[2] is None else bytes(r[2]))
    diffs = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert not diffs, diffs[:10]


def test_quarantine_daily_reasons_match_the_reading(spark, sf001):
    from collections import Counter

    from fraglens.plans import reports

    got = {(r["day"], r["reason"]): r["records"] for r in reports.quarantine_daily_reasons(spark, sf001).collect()}
    seen = {}
    for r in S.telemetry_messages(spark, sf001).select("topic", "topic_partition", "msg_offset", "msg_value", "msg_time").collect():
        seen[(r[0], r[1], r[2])] = (reason_of(None if r[3] is None else bytes(r[3])), r[4].date())
    expected = Counter((day, reason) for reason, day in seen.values() if reason is not None)
    assert got == dict(expected)
