"""Stream plans: replay the landed topic under ``root`` through a streaming query.

Each plan starts its streams in replay mode (process everything available, then
stop), with checkpoints and output tables in a fresh run folder, and returns the
table the stream wrote.  Pointed at a Kafka source with a processing-time
trigger, the same queries run continuously.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fraglens.plans import source as S
from fraglens.sources.tables import Layout, read_parquet_folder
from fraglens.sources.workspace import new_run_dir
from fraglens.streaming import ingest, live

REPLAY = ingest.StreamSettings(available_now=True)


def _replay(spark: SparkSession, root: str) -> ingest.StreamSettings:
    """Replay settings that use all cores of the cluster, however few files the topic has."""
    tasks = S.tasks_to_parse(S.telemetry_messages(spark, root))
    return replace(REPLAY, shuffle_partitions=spark.sparkContext.defaultParallelism, parse_tasks=tasks)


def _ingest(spark: SparkSession, root: str, purpose: str) -> Layout:
    layout = Layout(new_run_dir(spark, purpose))
    # Register this run's tables under its own database names, so runs never collide.
    prefix = "run_" + layout.root.rsplit("-", 1)[-1] + "_"
    settings = replace(_replay(spark, root), register_tables=True, database_prefix=prefix)
    queries = ingest.start_ingest(spark, S.topic_source(root), layout, settings)
    ingest.await_ingest(queries, replay=True)
    return layout


def stream_raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the raw table; returns the raw table."""
    return ingest.raw_table(spark, _ingest(spark, root, "stream-ingest"))


def stream_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic's flagged events into the anomaly table; returns the anomaly table."""
    return ingest.anomaly_table(spark, _ingest(spark, root, "stream-anomalies"))


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream an alert message for every critical anomaly; returns the alert folder."""
    run = new_run_dir(spark, "alerts")
    q = ingest.start_alerts(spark, S.topic_source(root), f"{run}/alerts", f"{run}/_checkpoints/alerts", _replay(spark, root))
    ingest.await_ingest([q], replay=True)
    return read_parquet_folder(spark, f"{run}/alerts", ingest.ALERT_SCHEMA)


def _live_view(spark: SparkSession, root: str, view: live.View) -> DataFrame:
    run = new_run_dir(spark, view.name.replace("_", "-"))
    ingest.await_ingest([live.start_view(spark, S.topic_source(root), run, _replay(spark, root), view)], replay=True)
    return live.read_view(spark, run, view)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic keeping each event's first arrival; returns the de-duplicated table."""
    return _live_view(spark, root, live.DEDUPLICATED_EVENTS)


def stream_windowed_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live anomaly counts per minute and type; returns the final window counts."""
    return _live_view(spark, root, live.WINDOW_COUNTS)


def stream_player_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for players with three flagged events in a ten-minute window; returns the alert table."""
    return _live_view(spark, root, live.PLAYER_ALERTS)


def stream_session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Live per-session totals; returns the final totals table."""
    return _live_view(spark, root, live.SESSION_TOTALS)


def stream_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily features kept current from the stream; returns the final feature table."""
    return _live_view(spark, root, live.DAILY_FEATURES)
