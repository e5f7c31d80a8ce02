"""The stages of ingest and of the daily feature job, each runnable on its own.

Useful for inspecting an intermediate result: what the parser accepted, the
player-day aggregates before scoring, the anomaly counts the join attaches, or
whether a rerun of a day leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.functions.time import utc_date
from fraglens.operators import features as FT
from fraglens.plans import jobs
from fraglens.plans import source as S
from fraglens.sources import messages as M
from fraglens.sources.tables import PLAYER_FEATURES, Layout, ensure_tables, list_tables, read_table, scan_day
from fraglens.sources.workspace import new_run_dir


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed topic parsed into raw-table rows (valid records, each once), without writing."""
    return M.ingest_events(S.topic_records(spark, root))


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Raw events encoded as topic messages, landed, then parsed back into raw rows."""
    landed = new_run_dir(spark, "roundtrip-topic")
    M.write_messages(M.encode_events(S.raw_events(spark, root)), landed)
    return M.ingest_events(M.read_messages(spark, M.TopicSource("files", landed)))


def latest_day(raw: DataFrame) -> dt.date | None:
    """The most recent UTC day with raw rows (one aggregate row)."""
    return raw.agg(utc_date(F.max("event_time")).alias("d")).first()["d"]


def day_scan(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Raw rows of one UTC day; by default the most recent day that has rows."""
    raw = S.raw_events(spark, root)
    target = jobs.resolve_day(day) if day is not None else latest_day(raw)
    if target is None:
        return raw.limit(0)
    return scan_day(raw, target)


def player_day_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and player: activity, combat totals and metric statistics, before scoring."""
    return FT.player_day_stats(S.raw_events(spark, root))


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and player: anomaly rows, sorted distinct types and their number."""
    return FT.anomaly_day_stats(S.anomaly_events(spark, root)).select(
        "feature_date", "player_id", F.col("anomaly_rows").alias("total_anomalies"),
        F.col("types").alias("anomaly_types"), "distinct_anomaly_types",
    )


def features_with_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Player-day aggregates with anomaly counts attached (0 and [] when none), before scoring."""
    return FT.attach_anomalies(
        FT.player_day_stats(S.raw_events(spark, root)), FT.anomaly_day_stats(S.anomaly_events(spark, root))
    )


def features_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Build every day twice into one table; the second run replaces the first, leaving one row per key."""
    layout = Layout(new_run_dir(spark, "features-rerun"))
    path = layout.path(PLAYER_FEATURES)
    raw, anomalies = S.raw_events(spark, root), S.anomaly_events(spark, root)
    first = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    jobs.backfill_features(raw, anomalies, path, first)
    jobs.backfill_features(raw, anomalies, path)
    return read_table(spark, layout, PLAYER_FEATURES)


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create both layers and the three tables in a fresh warehouse, load the raw rows, list the tables."""
    layout = Layout(new_run_dir(spark, "catalog"))
    prefix = "fl_" + layout.root.rsplit("-", 1)[-1] + "_"
    ensure_tables(spark, layout, prefix)
    raw = S.raw_events(spark, root)
    raw.select(*spark.table(f"{prefix}bronze.raw_events").columns).write.insertInto(f"{prefix}bronze.raw_events")
    tables = list_tables(spark, prefix)
    counts = spark.table(f"{prefix}bronze.raw_events").agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    return tables.withColumn("raw_rows_loaded", F.lit(counts))
