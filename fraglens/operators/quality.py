"""Data-quality reports and repairs for the topic and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens import schemas
from fraglens.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, seconds_between, utc_date, utc_minute
from fraglens.operators.features import FEATURE_KEY
from fraglens.sources.messages import MESSAGE_KEYS


def column_null_rates(raw: DataFrame) -> DataFrame:
    """Per event_date and column: rows, NULL values, and NaN values (0 for non-double columns).

    The 30 columns are counted in one aggregation per day, then unpivoted, so the
    shuffle carries one partial row per task and day.
    """
    columns = [c for c in schemas.RAW_EVENTS_SCHEMA.fieldNames() if c != "event_date"]
    types = {f.name: f.dataType for f in schemas.RAW_EVENTS_SCHEMA.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if isinstance(types[c], T.DoubleType):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"nan__{c}"))
    wide = raw.groupBy("event_date").agg(*aggs)
    entries = []
    for c in columns:
        nan = f"nan__{c}" if isinstance(types[c], T.DoubleType) else "CAST(0 AS BIGINT)"
        entries.append(f"'{c.lower()}', n__{c}, {nan}")
    stack = f"stack({len(columns)}, {', '.join(entries)}) AS (column_name, null_values, nan_values)"
    return wide.selectExpr("event_date", stack, "rows").select(
        "event_date", "column_name", "rows", "null_values", "nan_values"
    )


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, first and last receive time and their spread."""
    agg = (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("event_received").alias("first_received"),
            F.max("event_received").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
    )
    return agg.select(
        "event_id", "copies", "first_received", "last_received",
        seconds_between("last_received", "first_received").alias("spread_seconds"),
    )


def dedup_raw_events(raw: DataFrame) -> DataFrame:
    """One row per non-NULL event_id: the copy received first, all columns unchanged.

    ``min_by`` over a struct of the row is a map-side combinable aggregate, so an
    event repeated many times is reduced inside each task before the shuffle.
    """
    cols = raw.columns
    others = [c for c in cols if c != "event_id"]
    packed = F.struct(*[F.col(c) for c in others])
    # Among copies received at the same instant the first in input order wins, as a stable sort would.
    positioned = raw.where(F.col("event_id").isNotNull()).select("*", F.monotonically_increasing_id().alias("_pos"))
    kept = positioned.groupBy("event_id").agg(
        F.min_by(packed, F.struct(F.col("event_received"), F.col("_pos"))).alias("_row")
    )
    return kept.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def dedup_anomaly_events(anomalies: DataFrame) -> DataFrame:
    """Distinct anomaly rows (all 14 columns, NULL equal to NULL) with how many times each was written."""
    cols = anomalies.columns
    return anomalies.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows late by over 5 minutes, 1 hour and 1 day, early rows, worst delay."""
    delay_us = F.unix_micros("event_received") - F.unix_micros("event_time")
    base = raw.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("day"), delay_us.alias("delay_us")
    )
    return base.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > 5 * MICROS_PER_MINUTE).alias("late_5m"),
        F.count_if(F.col("delay_us") > 60 * MICROS_PER_MINUTE).alias("late_1h"),
        F.count_if(F.col("delay_us") > MICROS_PER_DAY).alias("late_1d"),
        F.count_if(F.col("delay_us") < 0).alias("early"),
        (F.max("delay_us") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def ingest_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC minute of broker time: records, value bytes and keyless records."""
    # Measure before de-duplicating, so the shuffle carries a few small columns, not the values.
    measured = messages.select(
        *MESSAGE_KEYS,
        utc_minute("msg_time").alias("minute"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
        F.col("msg_key").isNull().alias("no_key"),
    )
    return (
        measured.dropDuplicates(MESSAGE_KEYS)
        .groupBy("topic_partition", "minute")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("value_bytes").cast("long").alias("bytes"),
            F.count_if(F.col("no_key")).alias("null_keys"),
        )
    )


def offset_gaps(messages: DataFrame, bucket_offsets: int = 1 << 20) -> DataFrame:
    """Missing offsets between neighbouring present offsets of each topic partition.

    A topic partition can hold billions of offsets, so it is cut into ranges of
    ``bucket_offsets``: gaps inside a range come from a window over that range,
    gaps between ranges from one summary row (lowest and highest offset) per range.
    """
    keys = ["topic", "topic_partition"]
    offsets = messages.select(*keys, "msg_offset", F.floor(F.col("msg_offset") / F.lit(bucket_offsets)).alias("_b")).distinct()
    inner = Window.partitionBy(*keys, "_b").orderBy("msg_offset")
    within = offsets.select(
        *keys, F.col("msg_offset").alias("after_offset"), F.lead("msg_offset").over(inner).alias("before_offset")
    )
    ranges = offsets.groupBy(*keys, "_b").agg(F.min("msg_offset").alias("_lo"), F.max("msg_offset").alias("_hi"))
    across = ranges.select(
        *keys, F.col("_hi").alias("after_offset"),
        F.lead("_lo").over(Window.partitionBy(*keys).orderBy("_b")).alias("before_offset"),
    )
    gaps = within.unionByName(across).where(F.col("before_offset") - F.col("after_offset") > 1)
    return gaps.select(*keys, "after_offset", "before_offset", (F.col("before_offset") - F.col("after_offset") - 1).alias("missing"))


def orphan_anomalies(anomalies: DataFrame, raw: DataFrame) -> DataFrame:
    """Anomaly rows with no raw event of the same player on the same UTC day (NULL keys are orphans)."""
    raw_days = (
        raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull())
        .select("player_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    keyed = anomalies.select(
        "event_id", "event_time", "player_id", "anomaly_type", "severity",
        utc_date("event_time").alias("event_date"),
    )
    cond = (keyed["player_id"] == raw_days["player_id"]) & (keyed["event_date"] == raw_days["day"])
    return keyed.join(raw_days, cond, "left_anti")


def stale_feature_days(features: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored player-days whose raw events include rows received after the features were written."""
    stored = features.groupBy(*FEATURE_KEY).agg(F.max("last_updated").alias("last_updated"))
    events = raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("feature_date"), "player_id", "event_received"
    )
    late = events.join(stored, FEATURE_KEY, "inner").where(F.col("event_received") > F.col("last_updated"))
    return late.groupBy(*FEATURE_KEY).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.min("event_received").alias("first_late_received"),
        F.first("last_updated").alias("last_updated"),
    )


def rows_per_day(raw: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per event_date present in either table: raw rows and anomaly rows."""
    r = raw.groupBy("event_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    a = anomalies.groupBy("event_date").agg(F.count(F.lit(1)).alias("anomaly_rows"))
    return r.join(a, "event_date", "full_outer").select(
        "event_date",
        F.coalesce(F.col("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.col("anomaly_rows"), F.lit(0)).alias("anomaly_rows"),
    )


def quarantine_daily_reasons(rejected: DataFrame) -> DataFrame:
    """Per UTC day of broker time and reason: quarantined records, partitions hit, first and last broker time."""
    return rejected.groupBy(utc_date("msg_time").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("topic_partition").alias("partitions"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def feature_freshness(features: DataFrame, raw: DataFrame) -> DataFrame:
    """Per stored feature day: rows and latest write, raw rows of that day, the latest receipt, and late rows.

    ``late_events`` counts raw rows of the day received after the day's latest
    feature write; ``lag_seconds`` is the latest receipt minus that write
    (positive when the day's features are older than its newest data).
    """
    stored = features.groupBy("feature_date").agg(
        F.count(F.lit(1)).alias("feature_rows"), F.max("last_updated").alias("last_updated")
    )
    events = raw.where(F.col("player_id").isNotNull() & F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("feature_date"), "event_received"
    )
    # One row per calendar day: a size bound by the calendar, so the day-keyed join never
    # funnels a whole day of events into one task.
    joined = events.join(F.broadcast(stored.select("feature_date", "last_updated")), "feature_date", "inner")
    per_day = joined.groupBy("feature_date").agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.max("event_received").alias("last_received"),
        F.count_if(F.col("event_received") > F.col("last_updated")).alias("late_events"),
    )
    out = stored.join(per_day, "feature_date", "left")
    return out.select(
        "feature_date", "feature_rows", "last_updated",
        F.coalesce(F.col("raw_events"), F.lit(0)).alias("raw_events"),
        "last_received",
        F.coalesce(F.col("late_events"), F.lit(0)).alias("late_events"),
        seconds_between("last_received", "last_updated").alias("lag_seconds"),
    )
