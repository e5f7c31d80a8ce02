"""Streams end in the same state as the batch computation over the same records."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from support import assert_same_rows
from fraglens.functions import rules as R
from fraglens.functions.time import utc_date
from fraglens.operators.detection import anomaly_rows
from fraglens.operators.features import daily_features
from fraglens.plans import source as S
from fraglens.plans import streams
from fraglens.sources import messages as M
from fraglens.sources.messages import TopicSource
from fraglens.sources.tables import RAW_EVENTS, Layout
from fraglens.streaming import ingest, live

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
NO_RECEIVED = [c for c in ingest.schemas.RAW_EVENTS_SCHEMA.fieldNames() if c != "event_received"]


@pytest.fixture(scope="module")
def batch_raw(spark, sf001):
    return M.ingest_events(S.telemetry_messages(spark, sf001), NOW)


def test_raw_ingest_equals_batch(spark, sf001, batch_raw):
    streamed = streams.stream_raw_ingest(spark, sf001)
    assert_same_rows(streamed.select(*NO_RECEIVED).collect(), batch_raw.select(*NO_RECEIVED).collect())
    assert streamed.where(F.col("event_received").isNull()).count() == 0


def test_anomalies_equal_batch_flags(spark, sf001, batch_raw):
    streamed = streams.stream_anomalies(spark, sf001)
    assert_same_rows(streamed.collect(), anomaly_rows(batch_raw).collect())


def test_restart_writes_each_record_once(spark, sf001, scratch, batch_raw):
    run = os.path.join(scratch, f"restart-{uuid.uuid4().hex[:8]}")
    landing = f"{run}/landing"
    layout = Layout(f"{run}/warehouse")
    messages = S.telemetry_messages(spark, sf001)
    cut = F.lit(dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)).cast("timestamp")
    settings = ingest.StreamSettings(available_now=True)
    source = TopicSource("files", landing)
    messages.where(F.col("msg_time") < cut).write.parquet(landing)
    ingest.await_ingest(ingest.start_ingest(spark, source, layout, settings), replay=True)
    first = ingest.raw_table(spark, layout).count()
    messages.where(F.col("msg_time") >= cut).write.mode("append").parquet(landing)
    ingest.await_ingest(ingest.start_ingest(spark, source, layout, settings), replay=True)
    raw = ingest.raw_table(spark, layout)
    assert 0 < first < raw.count()
    assert_same_rows(raw.select(*NO_RECEIVED).collect(), batch_raw.select(*NO_RECEIVED).collect())
    assert_same_rows(ingest.anomaly_table(spark, layout).collect(), anomaly_rows(batch_raw).collect())
    quarantine = spark.read.parquet(layout.quarantine_path())
    assert quarantine.count() + raw.count() == messages.select(*M.MESSAGE_KEYS).distinct().count()


def test_alerts_match_critical_flags(spark, sf001, batch_raw):
    alerts = streams.alert_messages(spark, sf001).collect()
    critical = anomaly_rows(batch_raw).where(F.col("severity") == "critical")
    assert_same_rows(
        [(a["event_id"], a["event_time"], a["player_id"], a["anomaly_type"], a["anomaly_reason"]) for a in alerts],
        critical.select("event_id", "event_time", "player_id", "anomaly_type", "anomaly_reason").collect(),
    )
    for a in alerts:
        value = json.loads(bytes(a["msg_value"]).decode("utf-8"))
        assert bytes(a["msg_key"]).decode("utf-8") == a["player_id"] == value["player_id"]
        assert value["severity"] == "critical" and value["event_id"] == a["event_id"]
        assert value["anomaly_reason"] == a["anomaly_reason"]
        assert value["event_time"] == a["event_time"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _flagged(batch_raw):
    return batch_raw.select("*", R.is_anomalous().alias("flagged"), R.anomaly_type().alias("anomaly_type"),
                            R.severity().alias("severity"))


def test_window_counts_equal_batch(spark, sf001, batch_raw):
    got = streams.stream_windowed_anomaly_counts(spark, sf001)
    minute = F.timestamp_micros(F.floor(F.unix_micros("event_time") / 60_000_000).cast("long") * 60_000_000)
    expected = (
        _flagged(batch_raw).where("flagged")
        .groupBy(minute.alias("window_start"), "anomaly_type")
        .agg(F.count(F.lit(1)).alias("anomalies"), F.count_distinct("player_id").alias("players"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                "anomaly_type", "anomalies", "players")
    )
    assert_same_rows(got.collect(), expected.collect())


def test_player_alerts_equal_batch(spark, sf001, batch_raw):
    got = streams.stream_player_alerts(spark, sf001)
    start = F.timestamp_micros(F.floor(F.unix_micros("event_time") / 600_000_000).cast("long") * 600_000_000)
    expected = (
        _flagged(batch_raw).where("flagged")
        .groupBy("player_id", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("anomalies"), F.min(R.severity_rank("severity")).alias("w"))
        .where("anomalies >= 3")
        .select("player_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
                "anomalies", R.severity_label(F.col("w")).alias("worst_severity"))
    )
    assert_same_rows(got.collect(), expected.collect())


def test_session_totals_equal_batch(spark, sf001, batch_raw):
    got = streams.stream_session_totals(spark, sf001)
    expected = _flagged(batch_raw).groupBy("player_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.sum(F.col("flagged").cast("long")).alias("flagged_events"),
    )
    assert_same_rows(got.collect(), expected.collect())


def test_stream_daily_features_equal_batch(spark, sf001, batch_raw):
    got = streams.stream_daily_features(spark, sf001).drop("last_updated")
    expected = daily_features(batch_raw, anomaly_rows(batch_raw), NOW).drop("last_updated")
    assert_same_rows(got.collect(), expected.collect())


def test_stream_dedup_keeps_first_arrival(spark, sf001):
    got = streams.stream_dedup_events(spark, sf001)
    decoded = M.decode_messages(M.drop_relanded(S.telemetry_messages(spark, sf001))).where("reject_reason IS NULL")
    arrival = F.struct("msg_time", "topic_partition", "msg_offset")
    expected = decoded.groupBy(F.col("payload.event_id").alias("event_id")).agg(
        F.min_by(F.struct(F.col("parsed_time").alias("event_time"), F.col("payload.player_id").alias("player_id"),
                          F.col("payload.session_id").alias("session_id"), "topic_partition", "msg_offset", "msg_time"),
                 arrival).alias("k")
    ).select("event_id", "k.event_time", "k.player_id", "k.session_id", utc_date("k.event_time").alias("event_date"),
             "k.topic_partition", "k.msg_offset", "k.msg_time")
    assert_same_rows(got.collect(), expected.collect())
    assert got.count() == decoded.select("payload.event_id").distinct().count()


def test_live_views_across_several_micro_batches(spark, sf001, scratch, batch_raw):
    run = os.path.join(scratch, f"live-{uuid.uuid4().hex[:8]}")
    landing = f"{run}/landing"
    messages = S.telemetry_messages(spark, sf001)
    cuts = [dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)]
    t = F.col("msg_time")
    c0, c1 = (F.lit(c).cast("timestamp") for c in cuts)
    settings = ingest.StreamSettings(available_now=True, shuffle_partitions=4)
    views = [live.DAILY_FEATURES, live.WINDOW_COUNTS, live.SESSION_TOTALS, live.PLAYER_ALERTS, live.DEDUPLICATED_EVENTS]
    # The middle part lands first, and the newest one twice.
    for part in (messages.where((t >= c0) & (t < c1)), messages.where(t >= c1), messages.where(t < c0), messages.where(t >= c1)):
        part.coalesce(1).write.mode("append").parquet(landing)
    source = TopicSource("files", landing, max_files_per_trigger=1)
    for view in views:
        ingest.await_ingest([live.start_view(spark, source, run, settings, view)], replay=True)
    once = {v.name: live.read_view(spark, run, v).drop("last_updated").collect() for v in views}
    features = daily_features(batch_raw, anomaly_rows(batch_raw), NOW).drop("last_updated")
    assert_same_rows(once["player_features_daily"], features.collect())
    minute = F.timestamp_micros(F.floor(F.unix_micros("event_time") / 60_000_000).cast("long") * 60_000_000)
    windows = (
        _flagged(batch_raw).where("flagged").groupBy(minute.alias("window_start"), "anomaly_type")
        .agg(F.count(F.lit(1)).alias("anomalies"), F.count_distinct("player_id").alias("players"))
    )
    got = [(r["window_start"], r["anomaly_type"], r["anomalies"], r["players"]) for r in once["window_counts"]]
    assert_same_rows(got, windows.collect())
    assert sum(r["events"] for r in once["session_totals"]) == batch_raw.count()
    assert len(once["deduplicated_events"]) == batch_raw.select("event_id").distinct().count()
    emitted = live.emitted_alerts(spark, run).select("player_id", "window_start")
    assert_same_rows(emitted.collect(), [(r["player_id"], r["window_start"]) for r in once["player_alerts"]])
    assert emitted.count() > 0
    for view in views:
        stored = spark.read.parquet(f"{run}/{view.name}").count()
        live.compact_view(spark, run, view)
        assert spark.read.parquet(f"{run}/{view.name}").count() <= stored
        assert_same_rows(live.read_view(spark, run, view).drop("last_updated").collect(), once[view.name])


def test_streams_equal_batch_on_odd_tables(spark, odd):
    batch = M.ingest_events(S.telemetry_messages(spark, odd), NOW)
    streamed = streams.stream_raw_ingest(spark, odd)
    assert_same_rows(streamed.select(*NO_RECEIVED).collect(), batch.select(*NO_RECEIVED).collect())
    features = streams.stream_daily_features(spark, odd).drop("last_updated")
    expected = daily_features(batch, anomaly_rows(batch), NOW).drop("last_updated")
    assert_same_rows(features.collect(), expected.collect())


def test_deliveries_in_any_broker_order_lose_nothing(spark, odd, scratch):
    """Three deliveries, the newest broker times first and one record landed twice."""
    topic = S.telemetry_messages(spark, odd).where("msg_time is not null").dropDuplicates(M.MESSAGE_KEYS)
    folder = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
    day = F.dayofmonth("msg_time")
    for part in (topic.where(day >= 5), topic.where(day < 3), topic.where((day >= 3) & (day < 5)).unionByName(topic.limit(1))):
        part.coalesce(1).write.mode("append").parquet(folder)
    run = Layout(os.path.join(scratch, f"run-{uuid.uuid4().hex[:8]}"))
    source = M.TopicSource("files", folder, max_files_per_trigger=1)
    settings = ingest.StreamSettings(available_now=True)
    ingest.await_ingest(ingest.start_ingest(spark, source, run, settings), replay=True)
    written = ingest.raw_table(spark, run)
    assert_same_rows(written.select(*NO_RECEIVED).collect(), M.ingest_events(topic, NOW).select(*NO_RECEIVED).collect())


def test_failed_batch_goes_on_where_it_stopped(spark, odd, scratch, monkeypatch):
    """The raw table has its rows, and half of its files moved again, when the anomaly table fails."""
    run = Layout(os.path.join(scratch, f"run-{uuid.uuid4().hex[:8]}"))
    settings = ingest.StreamSettings(available_now=True)
    real = ingest.append_batch

    def fails(rows, layout, table, staging, day):
        if table != RAW_EVENTS:
            raise OSError("store is away")
        real(rows, layout, table, staging, day)

    monkeypatch.setattr(ingest, "append_batch", fails)
    with pytest.raises(StreamingQueryException, match="store is away"):
        ingest.await_ingest(ingest.start_ingest(spark, S.topic_source(odd), run, settings), replay=True)
    written = ingest.raw_table(spark, run).count()
    assert written > 0 and ingest.anomaly_table(spark, run).count() == 0
    monkeypatch.setattr(ingest, "append_batch", real)
    ingest.await_ingest(ingest.start_ingest(spark, S.topic_source(odd), run, settings), replay=True)
    batch = M.ingest_events(S.telemetry_messages(spark, odd), NOW)
    assert ingest.raw_table(spark, run).count() == written == batch.count()
    assert_same_rows(ingest.anomaly_table(spark, run).collect(), anomaly_rows(batch).collect())


def test_continuous_ingest_runs_until_stopped(spark, odd, scratch):
    run = Layout(os.path.join(scratch, f"run-{uuid.uuid4().hex[:8]}"))
    (query,) = ingest.start_ingest(spark, S.topic_source(odd), run, ingest.StreamSettings(trigger="1 second"))
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    ingest.await_ingest([query], replay=False)
    rows = {r["table_name"]: r["rows"] for r in ingest.ingested_rows(spark, run).groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()}
    topic = S.telemetry_messages(spark, odd).select(*M.MESSAGE_KEYS).distinct().count()
    assert rows["raw"] + rows["quarantine"] == topic and 0 < rows["anomaly"] < rows["raw"]
