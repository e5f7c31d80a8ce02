"""Live views of the event stream, kept as tables of partial aggregates.

Each micro-batch is aggregated by the view's key and appended, once, to the view's table;
reading the view combines the rows of a key (:func:`read_view`). That table is the whole
state: nothing is kept in memory between batches, a restart goes on from it, late events
count whatever their delay, and a batch costs only its own rows. Distinct counts stay exact
without sets, because what is counted belongs to the key: a player's day has a row for each
session and match, so no row grows with traffic. :func:`compact_view` combines the stored
rows when many batches have left theirs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraglens import schemas
from fraglens.functions import rules as R
from fraglens.functions.time import MICROS_PER_MINUTE, truncate_micros, utc_date
from fraglens.operators.features import kd_ratio, risk_score
from fraglens.sources import messages as M
from fraglens.sources.append import append_once
from fraglens.sources.tables import overwrite_partitions, read_parquet_folder
from fraglens.sources.workspace import ensure_checkpoint_dir
from fraglens.streaming.ingest import Commit, StreamSettings, follow_topic, valid_events

KEY_BUCKETS = 64
#: Flagged events in one window that raise an alert, and the window's minutes.
ALERT_EVENTS = 3
ALERT_MINUTES = 10


@dataclass(frozen=True)
class View:
    """A live view: how events become rows, how rows of one key combine, and what a reader sees.

    ``rows`` shapes the records of a batch into single-event rows with the columns of
    ``key`` and ``values``; ``values`` maps each other column to its type and the SQL
    aggregate that combines it. The table is partitioned by ``partition``.
    """

    name: str
    partition: str
    key: dict[str, str]
    values: dict[str, tuple[str, str]]
    rows: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]

    def schema(self) -> T.StructType:
        columns = self.key | {name: kind for name, (kind, _) in self.values.items()}
        return T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))

    def combine(self, rows: DataFrame, *also: str) -> DataFrame:
        """One row for each key (and value of ``also``)."""
        combined = rows.groupBy(*self.key, *also).agg(*(F.expr(how).alias(name) for name, (_, how) in self.values.items() if name not in also))
        return schemas.conform(combined, self.schema())


def _sums(*names: str, kind: str = "long") -> dict[str, tuple[str, str]]:
    return {name: (kind, f"sum({name})") for name in names}


def flagged_events(records: DataFrame) -> DataFrame:
    """Valid records of a batch with the detection outcome attached; ``anomaly_type`` is NULL if not flagged."""
    return valid_events(records).select(
        "*",
        R.is_anomalous().alias("flagged"),
        R.anomaly_type().alias("anomaly_type"),
        R.severity().alias("severity"),
    )


def _window(minutes: int) -> list:
    start = truncate_micros("event_time", minutes * MICROS_PER_MINUTE)
    return [start.alias("window_start"), utc_date(start).alias("window_day")]


def _window_end(minutes: int):
    return (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end")


WINDOW_COUNTS = View(
    name="window_counts",
    partition="window_day",
    key={"window_day": "date", "window_start": "timestamp", "anomaly_type": "string", "player_id": "string"},
    values=_sums("anomalies"),
    rows=lambda records: flagged_events(records).where("flagged").select("anomaly_type", "player_id", F.lit(1).alias("anomalies"), *_window(1)),
    result=lambda counted: counted.groupBy("window_start", "anomaly_type")
    .agg(F.sum("anomalies").alias("anomalies"), F.count("*").alias("players"))
    .select("window_start", _window_end(1), "anomaly_type", "anomalies", "players"),
)


def _alerts(counted: DataFrame) -> DataFrame:
    severity = R.severity_label(F.col("worst")).alias("worst_severity")
    return counted.where(f"anomalies >= {ALERT_EVENTS}").select("player_id", "window_start", _window_end(ALERT_MINUTES), "anomalies", severity)


PLAYER_ALERTS = View(
    name="player_alerts",
    partition="window_day",
    key={"window_day": "date", "player_id": "string", "window_start": "timestamp"},
    values=_sums("anomalies") | {"worst": ("int", "min(worst)")},
    rows=lambda records: flagged_events(records)
    .where("flagged")
    .select("player_id", F.lit(1).alias("anomalies"), R.severity_rank("severity").alias("worst"), *_window(ALERT_MINUTES)),
    result=_alerts,
)


def _session_rows(records: DataFrame) -> DataFrame:
    return flagged_events(records).select(
        F.pmod(F.xxhash64("player_id", "session_id"), F.lit(KEY_BUCKETS)).cast("int").alias("key_bucket"),
        "player_id", "session_id", F.lit(1).alias("events"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("kills", "deaths")),
        F.col("event_time").alias("first_event_time"), F.col("event_time").alias("last_event_time"),
        F.col("flagged").cast("long").alias("flagged_events"),
    )


SESSION_TOTALS = View(
    name="session_totals",
    partition="key_bucket",
    key={"key_bucket": "int", "player_id": "string", "session_id": "string"},
    values=_sums("events", "kills", "deaths")
    | {"first_event_time": ("timestamp", "min(first_event_time)"), "last_event_time": ("timestamp", "max(last_event_time)")}
    | _sums("flagged_events"),
    rows=_session_rows,
    result=lambda totals: totals.drop("key_bucket"),
)


#: Metric -> how many of its values are not NULL, for the means of a player's day.
_MEANS = {"accuracy": "accuracies", "reaction_time_ms": "reaction_times", "movement_speed": "speeds", "headshot_ratio": "headshot_ratios"}


def _feature_rows(records: DataFrame) -> DataFrame:
    return flagged_events(records).select(
        utc_date("event_time").alias("feature_date"), "player_id", "session_id", "match_id", "anomaly_type",
        F.lit(1).alias("events"), "kills", "deaths", "assists",
        *(F.col(m).cast("double").alias(m) for m in _MEANS),
        *(F.col(m).isNotNull().cast("long").alias(n) for m, n in _MEANS.items()),
        F.col("accuracy").alias("max_accuracy"),
        F.col("reaction_time_ms").alias("min_reaction_time_ms"),
        F.col("movement_speed").alias("max_movement_speed"),
        F.col("event_received").alias("last_updated"),
    )


def _player_days(stored: DataFrame) -> DataFrame:
    days = stored.groupBy("feature_date", "player_id").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("match_id").alias("total_matches"),
        F.sum("events").alias("total_events"),
        *(F.sum(c).alias(f"total_{c}") for c in ("kills", "deaths", "assists")),
        *(F.try_divide(F.sum(m), F.sum(n)).alias(f"avg_{m}") for m, n in _MEANS.items()),
        F.max("max_accuracy").alias("max_accuracy"),
        F.min("min_reaction_time_ms").alias("min_reaction_time_ms"),
        F.max("max_movement_speed").alias("max_movement_speed"),
        F.sum(F.when(F.col("anomaly_type").isNotNull(), F.col("events")).otherwise(0)).alias("total_anomalies"),
        # A handful of types at most.
        F.sort_array(F.collect_set("anomaly_type")).alias("anomaly_types"),
        F.max("last_updated").alias("last_updated"),
    )
    scored = days.select("*", kd_ratio("total_kills", "total_deaths").alias("kd_ratio"), risk_score().alias("risk_score"))
    return schemas.conform(scored, schemas.PLAYER_FEATURES_SCHEMA)


DAILY_FEATURES = View(
    name="player_features_daily",
    partition="feature_date",
    key={"feature_date": "date", "player_id": "string", "session_id": "string", "match_id": "string", "anomaly_type": "string"},
    values=_sums("events", "kills", "deaths", "assists")
    | _sums(*_MEANS, kind="double")
    | _sums(*_MEANS.values())
    | {
        "max_accuracy": ("double", "max(max_accuracy)"),
        "min_reaction_time_ms": ("int", "min(min_reaction_time_ms)"),
        "max_movement_speed": ("double", "max(max_movement_speed)"),
        "last_updated": ("timestamp", "max(last_updated)"),
    },
    rows=_feature_rows,
    result=_player_days,
)


_ARRIVAL = {
    "event_date": "date", "event_time": "timestamp", "player_id": "string", "session_id": "string",
    "topic_partition": "int", "msg_offset": "long", "msg_time": "timestamp",
}

#: The first arrival of each event by broker time, partition and offset, whatever order records land in.
DEDUPLICATED_EVENTS = View(
    name="deduplicated_events",
    partition="event_date",
    key={"event_id": "string"},
    values={name: (kind, f"min_by({name}, struct(msg_time, topic_partition, msg_offset))") for name, kind in _ARRIVAL.items()},
    rows=lambda records: records.where("reject_reason IS NULL").select(
        "payload.event_id", utc_date("parsed_time").alias("event_date"), F.col("parsed_time").alias("event_time"),
        "payload.player_id", "payload.session_id", "topic_partition", "msg_offset", "msg_time",
    ),
    result=lambda first: first.select("event_id", "event_time", "player_id", "session_id", "event_date", "topic_partition", "msg_offset", "msg_time"),
)

#: Views by the name the command line knows them by.
VIEWS = {
    "window_counts": WINDOW_COUNTS,
    "player_alerts": PLAYER_ALERTS,
    "session_totals": SESSION_TOTALS,
    "daily_features": DAILY_FEATURES,
    "dedup_events": DEDUPLICATED_EVENTS,
}


def _stored_rows(spark: SparkSession, root: str, view: View) -> DataFrame:
    return read_parquet_folder(spark, f"{root}/{view.name}", view.schema())


def read_view(spark: SparkSession, root: str, view: View) -> DataFrame:
    """The current content of a view."""
    return view.result(view.combine(_stored_rows(spark, root, view)))


def emitted_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as they were raised, one for each player and window."""
    schema = "window_day date, player_id string, window_start timestamp, window_end timestamp, anomalies long, worst_severity string"
    return read_parquet_folder(spark, f"{root}/player_alerts_emitted", T.StructType.fromDDL(schema))


def _raise_alerts(root: str, counted: DataFrame, commit: Commit) -> None:
    """Emit an alert for each window of ``counted`` that reaches the threshold with this batch.

    Called before the batch is appended to the view, so that the view holds what came before.
    """
    spark = counted.sparkSession
    days = [r[0] for r in counted.select("window_day").distinct().collect()]  # bounded by the calendar
    key = list(PLAYER_ALERTS.key)
    before = PLAYER_ALERTS.combine(_stored_rows(spark, root, PLAYER_ALERTS).where(F.col("window_day").isin(days)))
    waiting = counted.join(before.where(f"anomalies >= {ALERT_EVENTS}"), key, "left_anti")
    now = PLAYER_ALERTS.combine(waiting.unionByName(before.join(waiting, key, "left_semi")))
    append_once(_alerts(now).withColumn("window_day", utc_date("window_start")), f"{root}/player_alerts_emitted", commit("emitted"), "window_day")


def start_view(spark: SparkSession, source: M.TopicSource, root: str, settings: StreamSettings, view: View) -> StreamingQuery:
    """Keep ``view`` current from the topic, in a table below ``root``.

    Player alerts are also emitted, each once, to a table of their own (:func:`emitted_alerts`).
    """

    def write(records: DataFrame, commit: Commit) -> None:
        combined = view.combine(view.rows(records))
        if view is PLAYER_ALERTS:
            _raise_alerts(root, combined, commit)
        append_once(combined, f"{root}/{view.name}", commit("rows"), view.partition)

    return follow_topic(spark, source, f"{root}/_checkpoints/{view.name}", settings, write, view.name)


def compact_view(spark: SparkSession, root: str, view: View) -> None:
    """Combine the stored rows of each key; run it while the view's stream is stopped."""
    ensure_checkpoint_dir(spark)
    also = [] if view.partition in view.key else [view.partition]
    combined = view.combine(_stored_rows(spark, root, view), *also).checkpoint(eager=True)
    overwrite_partitions(combined, f"{root}/{view.name}", view.partition)
