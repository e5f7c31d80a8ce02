"""Topic records: parsing, validation reasons, quarantine and the encode/ingest round trip."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from support import data_dir
from fraglens.functions.time import iso_utc_text, parse_event_time
from fraglens.plans import source as S
from fraglens.sources import messages as M

REQUIRED = {
    "event_id": "e-1", "event_time": "2024-01-01T10:00:00.123456Z", "player_id": "player_1",
    "session_id": "s1", "match_id": "m1", "event_type": "player_action",
}


def _msg(offset, value, key=b"player_1", partition=0):
    raw = value if (value is None or isinstance(value, bytes)) else value.encode("utf-8")
    return (offset, partition, "game.telemetry.v2", key, raw, dt.datetime(2024, 1, 1, 10, 0, 1))


def _messages(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, topic_partition int, topic string, msg_key binary, msg_value binary, msg_time timestamp")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T10:00:00.123456Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ("2024-01-01T10:00:00.123+0300", dt.datetime(2024, 1, 1, 7, 0, 0, 123000)),
        ("2024-01-01T10:00:00.5-05:00", dt.datetime(2024, 1, 1, 15, 0, 0, 500000)),
        ("junk", None),
        ("2024", None),
        ("", None),
        ("0000-00-00T00:00:00Z", None),
        ("2024-02-30T10:00:00Z", None),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01T10:00:00.1234567Z", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("ts")).first()["ts"]
    assert got == expected


def test_iso_text_has_six_fraction_digits(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0),), (dt.datetime(1999, 12, 31, 23, 59, 59, 1),)], "ts timestamp")
    got = [r[0] for r in df.select(iso_utc_text("ts")).collect()]
    assert got == ["2024-01-01T10:00:00.000000Z", "1999-12-31T23:59:59.000001Z"]


def test_validation_reasons(spark):
    # Records made up for the test, including deliberately broken payloads.
    ok = dict(REQUIRED)
    extra = dict(REQUIRED, event_id="e-2", unknown_field=1, debug_trace="x" * 600)
    key_differs = dict(REQUIRED, event_id="e-3")
    rows = [
        _msg(1, json.dumps(ok)),
        _msg(2, json.dumps(extra)),
        _msg(3, json.dumps(key_differs), key=b"someone_else"),
        _msg(4, "{}"),
        _msg(5, json.dumps({k: v for k, v in REQUIRED.items() if k != "match_id"})),
        _msg(6, json.dumps(dict(REQUIRED, event_id=None))),
        _msg(7, '{"event_id": "e-7", "event_time": '),
        _msg(8, ""),
        _msg(9, None),
        _msg(10, json.dumps(dict(REQUIRED, kills="many"))),
        _msg(11, json.dumps(dict(REQUIRED, event_time="junk"))),
        _msg(12, json.dumps(dict(REQUIRED, event_time="2024"))),
        _msg(13, b'{"event_id": "e-13\xff"}'),
        _msg(14, "[1, 2]"),
        _msg(1, json.dumps(ok)),  # landed twice: same partition and offset
    ]
    decoded = M.decode_messages(M.drop_relanded(_messages(spark, rows)))
    reasons = {r["msg_offset"]: r["reject_reason"] for r in decoded.collect()}
    assert reasons == {
        1: None, 2: None, 3: None,
        4: "missing_field", 5: "missing_field", 6: "missing_field",
        7: "malformed_json", 8: "malformed_json", 9: "malformed_json", 10: "malformed_json",
        11: "bad_event_time", 12: "bad_event_time",
        13: "malformed_json", 14: "malformed_json",
    }
    events = M.parsed_events(decoded).collect()
    assert sorted(e["event_id"] for e in events) == ["e-1", "e-2", "e-3"]
    assert all(e["player_id"] == "player_1" for e in events)
    rejected = M.rejected_records(decoded).collect()
    bad_utf8 = [r for r in rejected if r["msg_offset"] == 13][0]
    assert "�" in bad_utf8["raw_value"]
    assert [r for r in rejected if r["msg_offset"] == 9][0]["raw_value"] is None


def test_only_required_fields_parse_as_nulls(spark):
    decoded = M.decode_messages(_messages(spark, [_msg(1, json.dumps(REQUIRED))]))
    row = M.parsed_events(decoded).first()
    assert row["accuracy"] is None and row["kills"] is None and row["is_alive"] is None
    assert row["event_time"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert row["event_date"] == dt.date(2024, 1, 1)


def test_accepted_plus_rejected_equals_input(spark, sf001):
    messages = S.telemetry_messages(spark, sf001)
    distinct = messages.select(*M.MESSAGE_KEYS).distinct().count()
    accepted = M.ingest_events(messages).count()
    rejected = M.rejected_messages(messages).count()
    assert accepted + rejected == distinct


def test_encode_then_ingest_is_identity(spark):
    folder = data_dir("sf0.01")
    raw = S.raw_events(spark, folder).where(F.col("event_id").isNotNull())
    encoded = M.encode_events(raw).select(
        F.lit(0).cast("long").alias("msg_offset"), F.lit(0).alias("topic_partition"),
        F.lit("t").alias("topic"), "msg_key", "msg_value", F.current_timestamp().alias("msg_time"),
    )
    back = M.parsed_events(M.decode_messages(encoded))
    fields = [c for c in raw.columns if c not in ("event_received", "event_date")]
    # Rows whose event_time is NULL cannot be events on the topic; all others must come back exactly.
    source = raw.where(F.col("event_time").isNotNull()).select(*fields)
    assert source.exceptAll(back.select(*fields)).count() == 0
    assert back.select(*fields).exceptAll(source).count() == 0


def test_kafka_options_map():
    src = M.TopicSource("kafka", "broker:9092", topic="game.telemetry.v2", max_offsets_per_trigger=1000, min_partitions=12)
    opts = src.kafka_options()
    assert opts["subscribe"] == "game.telemetry.v2"
    assert opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "12"


def test_kafka_sink_columns(spark):
    df = spark.createDataFrame([(b"p1", b"{}")], "msg_key binary, msg_value binary")
    assert M.to_kafka_columns(df).columns == ["key", "value"]
    assert M.kafka_sink_options("broker:9092", "alerts") == {"kafka.bootstrap.servers": "broker:9092", "topic": "alerts"}


def test_only_one_json_object_is_an_event(spark):
    """Made-up payloads around one valid event."""
    good = '{"event_id":"e","event_time":"2026-03-01T10:00:00Z","player_id":"p","session_id":"s","match_id":"m","event_type":"kill"}'
    bad = [good + " trailing", good + good, good + "," + good, f"[{good}]", good.replace('"', "'"), "1", "null", good[:-1]]
    # Text that closes a bracket or brace it did not open, and opens another one for what follows.
    bad += [good + end for end in ('],"x":[1', '],"p":[' + good, '},"z":{"q":{}', "}", "]}", '},"q":' + good)]
    rows = [("t", 0, n, None, v.encode(), dt.datetime(2026, 3, 1)) for n, v in enumerate([good, *bad])]
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset long, msg_key binary, msg_value binary, msg_time timestamp")
    reasons = {r["msg_offset"]: r["reject_reason"] for r in M.decode_messages(df).collect()}
    assert reasons == {0: None} | {n: "malformed_json" for n in range(1, len(rows))}
