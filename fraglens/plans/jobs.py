"""Batch jobs that maintain the warehouse tables.

Each job reads its inputs, computes with the operators, and replaces whole day
partitions, so a rerun gives the same table.  Processing-time stamps
(``event_received``, ``last_updated``) are one literal per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraglens import schemas
from fraglens.functions.time import resolve_day, utc_date
from fraglens.operators import quality, trends
from fraglens.operators.detection import anomaly_rows
from fraglens.operators.features import FEATURE_KEY, daily_features, latest_version
from fraglens.sources import messages as M
from fraglens.sources.tables import (
    ANOMALY_EVENTS,
    PLAYER_FEATURES,
    RAW_EVENTS,
    Layout,
    empty_partitions,
    merge_by_key,
    overwrite_partitions,
    read_parquet_folder,
    read_table,
    replace_days,
    scan_day,
)
from fraglens.sources.versions import read_version, write_version
from fraglens.sources.workspace import ensure_checkpoint_dir


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc)


# ------------------------------------------------------------- daily features


def _write_feature_days(rows: DataFrame, features: str | Layout) -> None:
    if isinstance(features, Layout):
        replace_days(rows, features, PLAYER_FEATURES)
    else:
        overwrite_partitions(rows, features, "feature_date")


def _read_features(spark: SparkSession, features: str | Layout) -> DataFrame:
    if isinstance(features, Layout):
        return read_table(spark, features, PLAYER_FEATURES)
    return read_parquet_folder(spark, features, schemas.PLAYER_FEATURES_SCHEMA)


def _empty_feature_days(spark: SparkSession, features: str | Layout, days: list) -> None:
    if not days:
        return
    if isinstance(features, Layout) and features.format == "iceberg":
        listed = ", ".join(f"DATE '{d.isoformat()}'" for d in days)
        spark.sql(f"DELETE FROM {features.table_name(PLAYER_FEATURES)} WHERE feature_date IN ({listed})")
        return
    path = features.path(PLAYER_FEATURES) if isinstance(features, Layout) else features
    empty_partitions(spark, path, schemas.PLAYER_FEATURES_SCHEMA, "feature_date", days)


def build_day(
    raw: DataFrame,
    anomalies: DataFrame,
    day: dt.date,
    now: dt.datetime | None = None,
    raw_partitioned: bool = False,
) -> DataFrame:
    """Feature rows of one UTC day; both inputs are restricted to that same day."""
    part = "event_date" if raw_partitioned else None
    return daily_features(
        scan_day(raw, day, partition_col=part), scan_day(anomalies, day, partition_col=part), _now(now)
    )


def run_daily(
    spark: SparkSession,
    raw: DataFrame,
    anomalies: DataFrame,
    features_path: str | Layout,
    day: dt.date | str | None = None,
    now: dt.datetime | None = None,
    raw_partitioned: bool = False,
) -> int:
    """Build one day (default yesterday in UTC) and replace that day's partition.

    An empty day writes nothing, leaves the table as it was and returns 0;
    otherwise returns the rows written.  ``features_path`` is a Parquet folder,
    or a :class:`Layout` whose feature table is written in its format.
    """
    target = resolve_day(day)
    part = "event_date" if raw_partitioned else None
    if scan_day(raw, target, partition_col=part).where(F.col("player_id").isNotNull()).isEmpty():
        return 0
    rows = build_day(raw, anomalies, target, now, raw_partitioned)
    _write_feature_days(rows, features_path)
    # Counting the written partition reads file footers only.
    return _read_features(spark, features_path).where(F.col("feature_date") == F.lit(target)).count()


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column (days or key buckets): a calendar-bounded list."""
    return [r[0] for r in df.select(col).distinct().collect()]


def backfill_features(
    raw: DataFrame,
    anomalies: DataFrame,
    features_path: str | Layout,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild every UTC day present in ``raw`` and replace exactly those days.

    Days absent from ``raw`` keep their stored rows.  The rebuilt rows are
    computed once (persisted for the write and the day list).  Returns rows
    written per day.
    """
    spark = raw.sparkSession
    rebuilt = daily_features(raw, anomalies, _now(now)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_feature_days(rebuilt, features_path)
        days = partition_values(rebuilt, "feature_date")
    finally:
        rebuilt.unpersist()
    raw_days = raw.where(F.col("event_time").isNotNull()).select(utc_date("event_time").alias("d"))
    # A day whose raw rows all lack a player builds no rows, yet its stored rows must go.
    gone = sorted(set(partition_values(raw_days, "d")) - set(days))
    _empty_feature_days(spark, features_path, gone)
    written = _read_features(spark, features_path)
    return written.where(F.col("feature_date").isin(days)).groupBy("feature_date").agg(
        F.count(F.lit(1)).alias("rows_written")
    )


def upsert_features(
    spark: SparkSession,
    raw: DataFrame,
    anomalies: DataFrame,
    features_path: str,
    now: dt.datetime | None = None,
) -> None:
    """Merge freshly built features into the table by (feature_date, player_id).

    Stored keys that repeat are first collapsed to their latest ``last_updated``;
    new rows replace matching keys; every other stored row stays.  Only the days
    that receive new rows are read and rewritten.
    """
    rebuilt = daily_features(raw, anomalies, _now(now)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge_by_key(
            spark, rebuilt, features_path, schemas.PLAYER_FEATURES_SCHEMA, FEATURE_KEY, "feature_date",
            collapse_order="last_updated",
        )
    finally:
        rebuilt.unpersist()


def features_drift(
    stored: DataFrame, raw: DataFrame, anomalies: DataFrame, now: dt.datetime | None = None, rel_tol: float = 1e-9
) -> DataFrame:
    """Compare stored features with a fresh rebuild on the days that have raw rows.

    status: ``new`` (only rebuilt), ``gone`` (only stored) or ``changed`` (events,
    anomalies or risk differ; risk with relative tolerance ``rel_tol``).
    """
    new = daily_features(raw, anomalies, _now(now))
    days = [r[0] for r in raw.where(F.col("event_time").isNotNull()).select(utc_date("event_time")).distinct().collect()]
    old = latest_version(stored.where(F.col("feature_date").isin(days)), FEATURE_KEY)
    o = old.select(*FEATURE_KEY, F.col("total_events").alias("stored_events"),
                   F.col("total_anomalies").alias("stored_anomalies"), F.col("risk_score").alias("stored_risk"),
                   F.lit(True).alias("_in_old"))
    n = new.select(*FEATURE_KEY, F.col("total_events").alias("new_events"),
                   F.col("total_anomalies").alias("new_anomalies"), F.col("risk_score").alias("new_risk"),
                   F.lit(True).alias("_in_new"))
    both = o.join(n, FEATURE_KEY, "full_outer")
    # NaN and infinite risks equal only themselves; NaN compares as larger than any number.
    largest = F.greatest(F.abs(F.col("stored_risk")), F.abs(F.col("new_risk")))
    risk_equal = F.col("stored_risk").eqNullSafe(F.col("new_risk")) | (
        (largest < F.lit(float("inf"))) & (F.abs(F.col("stored_risk") - F.col("new_risk")) <= F.lit(rel_tol) * largest)
    )
    differs = (
        ~F.col("stored_events").eqNullSafe(F.col("new_events"))
        | ~F.col("stored_anomalies").eqNullSafe(F.col("new_anomalies"))
        | ~F.coalesce(risk_equal, F.lit(False))
    )
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("gone"))
        .when(differs, F.lit("changed"))
    )
    return both.select(*FEATURE_KEY, status.alias("status"), "stored_events", "new_events", "stored_risk", "new_risk").where(
        F.col("status").isNotNull()
    )


# ------------------------------------------------------------- ingest


def ingest_batch(spark: SparkSession, messages: DataFrame, layout: Layout, now: dt.datetime | None = None) -> DataFrame:
    """Bounded backfill of landed messages into the raw table, replacing only the days written.

    Valid records go to the raw table (each landed record once), invalid ones to
    the quarantine folder with their reason.  Returns the written rows.
    """
    rejected = M.rejected_messages(messages)
    overwrite_partitions(rejected.withColumn("reject_date", utc_date("msg_time")), layout.quarantine_path(), "reject_date")
    events = M.ingest_events(messages, _now(now))
    # The write itself reports its days, a short calendar list; they select the partitions to return.
    written = Observation()
    replace_days(events.observe(written, F.collect_set("event_date").alias("days")), layout, RAW_EVENTS)
    return read_table(spark, layout, RAW_EVENTS).where(F.col("event_date").isin(written.get["days"]))


def detect_batch(spark: SparkSession, raw: DataFrame, layout: Layout) -> DataFrame:
    """Flag raw rows and replace the anomaly table's days they cover; returns the table's rows.

    Days of ``raw`` on which nothing is flagged any more are emptied.
    """
    flagged = anomaly_rows(raw)
    replace_days(flagged, layout, ANOMALY_EVENTS)
    stale = set(partition_values(raw, "event_date")) - set(partition_values(flagged, "event_date"))
    stale &= set(partition_values(read_table(spark, layout, ANOMALY_EVENTS), "event_date"))
    if stale and layout.format == "iceberg":
        days = ", ".join(f"DATE '{d}'" for d in sorted(stale - {None}))
        spark.sql(f"DELETE FROM {layout.table_name(ANOMALY_EVENTS)} WHERE event_date IN ({days})")
    elif stale:
        empty_partitions(spark, layout.path(ANOMALY_EVENTS), schemas.ANOMALY_EVENTS_SCHEMA, "event_date", stale)
    return read_table(spark, layout, ANOMALY_EVENTS)


def rebuild_deduplicated_raw(spark: SparkSession, raw: DataFrame, path: str, in_place: bool = False) -> DataFrame:
    """Write the raw table without repeated deliveries, partitioned by event_date.

    With ``in_place`` (``path`` is where ``raw`` is read from) the de-duplicated
    rows are first checkpointed to the shared checkpoint folder, so the overwrite
    never reads the files it replaces.
    """
    deduped = quality.dedup_raw_events(raw)
    if not in_place:
        overwrite_partitions(deduped, path, "event_date")
        return read_parquet_folder(spark, path, schemas.RAW_EVENTS_SCHEMA)
    ensure_checkpoint_dir(spark)
    before = partition_values(raw, "event_date")
    deduped = deduped.checkpoint(eager=True)
    overwrite_partitions(deduped, path, "event_date")
    # Partitions that kept no row (only rows without an event id) are emptied too.
    empty_partitions(spark, path, schemas.RAW_EVENTS_SCHEMA, "event_date",
                     set(before) - set(partition_values(deduped, "event_date")))
    return read_parquet_folder(spark, path, schemas.RAW_EVENTS_SCHEMA)


def merge_tier_history(spark: SparkSession, observations: DataFrame, path: str) -> DataFrame:
    """Merge newer tier observations into the history table at ``path``; returns the table.

    The merged rows are written to the shared checkpoint folder first, so the table is
    never overwritten while it is being read.
    """
    ensure_checkpoint_dir(spark)
    history = read_parquet_folder(spark, path, trends.HISTORY_SCHEMA)
    merged = trends.merge_tier_history(history, observations).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return read_parquet_folder(spark, path, trends.HISTORY_SCHEMA)


def revise_tier_history(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Merge new and rewritten feature rows into the tier history at ``path``; returns what changed.

    Days may come in any order. The history and the scores behind it are written as a new
    version of the table, so a merge that fails leaves the old one intact, and merging the
    same rows again changes nothing.
    """
    scores = read_version(spark, path, "scores", trends.TIER_ROWS_SCHEMA)
    history = read_version(spark, path, "history", trends.HISTORY_SCHEMA)
    merged = trends.newest_scores(scores.unionByName(features.select(*scores.columns)))
    write_version(spark, path, {"scores": merged, "history": trends.revised_tier_history(history, merged, features)})
    return trends.version_changes(history, read_version(spark, path, "history", trends.HISTORY_SCHEMA))


def rebuild_deduplicated_anomalies(spark: SparkSession, anomalies: DataFrame, path: str) -> DataFrame:
    """Rewrite the anomaly table partitions without replayed rows; returns rows with their copy counts."""
    counted = quality.dedup_anomaly_events(anomalies)
    ensure_checkpoint_dir(spark)
    counted = counted.checkpoint(eager=True)
    overwrite_partitions(counted.drop("copies"), path, "event_date")
    return counted
