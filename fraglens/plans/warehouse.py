"""Plans that maintain tables: each runs a job into a fresh run folder and returns its result.

The run folder comes from :func:`fraglens.sources.workspace.new_run_dir`
(shared storage named by the session).  Where a job updates an existing table,
the exported table is first staged into the run folder, because the export is
read-only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens import schemas
from fraglens.operators import models, trends
from fraglens.operators.features import FEATURE_KEY, latest_version
from fraglens.operators.reports import top_risk_days
from fraglens.plans import jobs
from fraglens.plans import source as S
from fraglens.sources import messages as M
from fraglens.sources.tables import (
    PLAYER_FEATURES,
    Layout,
    overwrite_partitions,
    read_parquet_folder,
    read_table,
)
from fraglens.sources.workspace import new_run_dir


def _stage_features(spark: SparkSession, root: str, layout: Layout, collapse: bool = False) -> str:
    """Copy the exported feature table into the run folder (optionally one row per key)."""
    path = layout.path(PLAYER_FEATURES)
    stored = S.player_features(spark, root)
    if collapse:
        stored = latest_version(stored, FEATURE_KEY)
    overwrite_partitions(stored, path, "feature_date")
    return path


def daily_features(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Build one UTC day (default yesterday) and replace that day in the feature table; returns the day's rows."""
    layout = Layout(new_run_dir(spark, "daily-features"))
    path = layout.path(PLAYER_FEATURES)
    target = jobs.resolve_day(day)
    jobs.run_daily(spark, S.raw_events(spark, root), S.anomaly_events(spark, root), path, target)
    return read_table(spark, layout, PLAYER_FEATURES).where(F.col("feature_date") == F.lit(target))


def features_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every day present in the raw table into the staged feature table; returns the whole table."""
    layout = Layout(new_run_dir(spark, "features-backfill"))
    path = _stage_features(spark, root, layout)
    jobs.backfill_features(S.raw_events(spark, root), S.anomaly_events(spark, root), path)
    return read_table(spark, layout, PLAYER_FEATURES)


def features_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge rebuilt features into the staged feature table by key; returns the whole table."""
    layout = Layout(new_run_dir(spark, "features-upsert"))
    path = _stage_features(spark, root, layout, collapse=True)
    jobs.upsert_features(spark, S.raw_events(spark, root), S.anomaly_events(spark, root), path)
    return read_table(spark, layout, PLAYER_FEATURES)


def features_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which stored player-days a rebuild would add, drop or change."""
    return jobs.features_drift(S.player_features(spark, root), S.raw_events(spark, root), S.anomaly_events(spark, root))


def batch_raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bounded backfill of the landed topic into a raw table; returns the written rows."""
    layout = Layout(new_run_dir(spark, "batch-ingest"))
    return jobs.ingest_batch(spark, S.topic_records(spark, root), layout)


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the landed records that cannot become raw events; returns the quarantine."""
    layout = Layout(new_run_dir(spark, "quarantine"))
    rejected = M.rejected_messages(S.topic_records(spark, root))
    rejected.write.mode("overwrite").parquet(layout.quarantine_path())
    return spark.read.parquet(layout.quarantine_path())


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish raw events as keyed JSON messages in the topic's landed form; returns key and value."""
    out = new_run_dir(spark, "encoded-topic")
    M.write_messages(M.encode_events(S.raw_events(spark, root)), out)
    return spark.read.parquet(out).select("msg_key", "msg_value")


def dedup_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw table without repeated deliveries; returns the de-duplicated table."""
    path = new_run_dir(spark, "raw-dedup")
    return jobs.rebuild_deduplicated_raw(spark, S.raw_events(spark, root), path).select(
        *schemas.RAW_EVENTS_SCHEMA.fieldNames()
    )


def dedup_anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the anomaly table without replayed rows; returns each distinct row with its copy count."""
    path = new_run_dir(spark, "anomaly-dedup")
    return jobs.rebuild_deduplicated_anomalies(spark, S.anomaly_events(spark, root), path)


def messages_to_top_risk(spark: SparkSession, root: str) -> DataFrame:
    """Landed topic to the ten riskiest player-days: ingest, flag, build features, rank."""
    layout = Layout(new_run_dir(spark, "end-to-end"))
    raw = jobs.ingest_batch(spark, S.topic_records(spark, root), layout)
    anomalies = jobs.detect_batch(spark, raw, layout)
    path = layout.path(PLAYER_FEATURES)
    jobs.backfill_features(raw, anomalies, path)
    return top_risk_days(read_table(spark, layout, PLAYER_FEATURES))


def adhoc_sql(spark: SparkSession, root: str, statement: str | None = None) -> DataFrame:
    """Register the raw, anomaly and feature tables as views and run a SQL statement over them.

    Without a statement, returns an unordered preview: row counts of the three views.
    """
    views = register_views(spark, root)
    if statement is None:
        statement = " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in views
        )
    return spark.sql(statement)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Temporary views ``raw_events``, ``anomaly_events`` and ``player_features_daily``."""
    names = ["raw_events", "anomaly_events", "player_features_daily"]
    for name in names:
        S.source_table(spark, root, name).createOrReplaceTempView(name)
    return names


def player_profile_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored features' risk tiers into a tier-history table, older half of the days first."""
    path = new_run_dir(spark, "tier-history")
    observations = trends.tier_observations(latest_version(S.player_features(spark, root), FEATURE_KEY))
    first, last = observations.agg(F.min("feature_date"), F.max("feature_date")).first()
    if first is not None:
        middle = F.lit(first + (last - first) / 2)
        jobs.merge_tier_history(spark, observations.where(F.col("feature_date") <= middle), path)
        observations = observations.where(F.col("feature_date") > middle)
    return jobs.merge_tier_history(spark, observations, path)


def behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Four behaviour profiles of player-days by k-means on standardised aim and movement."""
    features = latest_version(S.player_features(spark, root), FEATURE_KEY)
    return models.behaviour_clusters(features)


def risk_score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Ban rate per half-unit band of a player's highest daily risk."""
    return models.risk_score_calibration(S.player_features(spark, root), S.review_verdicts(spark, root))


def rule_precision_by_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Flagged players and anomaly rows per anomaly type and standing verdict."""
    return models.rule_precision_by_verdict(S.anomaly_events(spark, root), S.review_verdicts(spark, root))


def verdict_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per banned player, how long after the first flag the ban came and how many flags preceded it."""
    return models.verdict_lead_time(S.anomaly_events(spark, root), S.review_verdicts(spark, root))


def cheat_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the ban classifier on player-day features; returns held-out metrics and coefficients."""
    features = latest_version(S.player_features(spark, root), FEATURE_KEY)
    _, _, metrics = models.train_cheat_classifier(features, S.review_verdicts(spark, root))
    return metrics


def cheat_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every player-day with the ban classifier and store the probability beside the risk score."""
    features = latest_version(S.player_features(spark, root), FEATURE_KEY)
    assembler, model, _ = models.train_cheat_classifier(features, S.review_verdicts(spark, root))
    scored = models.score_player_days(features, assembler, model)
    path = new_run_dir(spark, "model-scores")
    overwrite_partitions(scored, path, "feature_date")
    return read_parquet_folder(spark, path, SCORES_SCHEMA)


SCORES_SCHEMA = T.StructType(
    [
        T.StructField("feature_date", T.DateType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("cheat_probability", T.DoubleType()),
    ]
)
