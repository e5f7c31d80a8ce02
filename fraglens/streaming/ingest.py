"""Continuous ingest of the event topic into the raw, anomaly and quarantine tables.

One stream reads, parses and de-duplicates the topic, and each micro-batch fills all
tables (:func:`follow_topic`). Every table keeps its own record of the batches it holds, so
a batch that is repeated after a failure goes on where it stopped and writes nothing
twice. Records may land in any order and any number of times: the offsets seen are
remembered as ranges (:mod:`fraglens.sources.landings`), and there is no other state.

Modes: ``trigger`` (default every 10 seconds) runs continuously;
``available_now=True`` replays everything available and stops when caught up.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraglens import schemas
from fraglens.functions import rules as R
from fraglens.functions.time import iso_utc_text, utc_date
from fraglens.operators.detection import anomaly_rows
from fraglens.sources import messages as M
from fraglens.sources.append import append_batch, append_once, forget
from fraglens.sources.landings import RANGES_SCHEMA, first_landings, relanded, seen_ranges
from fraglens.sources.tables import ANOMALY_EVENTS, RAW_EVENTS, Layout, ensure_tables, read_parquet_folder, read_table

DEFAULT_TRIGGER = "10 seconds"
DEFAULT_LATENESS = "5 minutes"
#: How often a continuous ingest looks whether one of its streams has ended.
POLL_SECONDS = 0.5


@dataclass(frozen=True)
class StreamSettings:
    """How the ingest streams run.

    ``parse_tasks`` deals each micro-batch over so many tasks before it is parsed, for
    topics that land in few large files; by default records are parsed where they are read.
    """

    trigger: str = DEFAULT_TRIGGER
    available_now: bool = False
    lateness: str = DEFAULT_LATENESS
    register_tables: bool = False
    database_prefix: str = ""
    shuffle_partitions: int | None = None
    parse_tasks: int | None = None



@contextmanager
def _session_values(spark: SparkSession, values: dict[str, str]):
    previous = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_writer(writer, spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Apply the trigger of ``settings`` and start the query."""
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime=settings.trigger)
    # A query copies the session's settings when it starts, so they are set around start() only.
    values = {"spark.sql.shuffle.partitions": str(settings.shuffle_partitions)} if settings.shuffle_partitions else {}
    with _session_values(spark, values):
        return writer.start()


def with_lateness(decoded: DataFrame, delay: str = DEFAULT_LATENESS) -> DataFrame:
    """Declare how late events may arrive.

    No stateful operator follows, so late events are kept and land in their own day.
    """
    return decoded.withWatermark("parsed_time", delay)


#: Names the folder in which a table records that it holds the current batch.
Commit = Callable[[str], str]


def follow_topic(
    spark: SparkSession,
    source: M.TopicSource,
    folder: str,
    settings: StreamSettings,
    write: Callable[[DataFrame, Commit], None],
    name: str,
) -> StreamingQuery:
    """Hand every micro-batch of the topic to ``write``: decoded, each record once over all deliveries.

    ``write`` gets the records and a function that gives each table's commit folder for
    this batch (see :func:`fraglens.sources.append.append_once`). The batch is parsed once
    and held in memory, or on the executors' disks, while it is written. ``folder`` keeps
    the checkpoint, the offsets seen and the commits.
    """
    messages = M.read_messages(spark, source, streaming=True)
    if settings.parse_tasks:
        messages = messages.repartition(settings.parse_tasks)
    decoded = with_lateness(M.decode_messages(messages), settings.lateness)
    text = F.when(F.col("reject_reason").isNotNull(), F.col("raw_text")).alias("raw_text")
    arriving = decoded.select(
        *M.MESSAGE_KEYS, "msg_time", "payload", "parsed_time", "reject_reason", text, F.current_timestamp().alias("received")
    )
    committed: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Streams switch adaptive execution off; these are ordinary batch queries.
        session.conf.set("spark.sql.adaptive.enabled", "true")
        done = committed.copy()

        def commit(table: str) -> str:
            committed.append(f"{folder}/{table}/{batch_id}")
            return committed[-1]

        held = [batch.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            if source.kind == "files":
                # Two versions take turns, so a repeated batch finds what was known before it.
                ranges = [f"{folder}/offsets/{(batch_id - back) % 2}" for back in (0, 1)]
                seen = session.read.schema(RANGES_SCHEMA).parquet(ranges[1]) if batch_id else None
                marked = relanded(batch, seen).persist()
                marked.count()
                held.append(marked)
                write(first_landings(batch, marked), commit)
                seen_ranges(batch, seen).write.mode("overwrite").parquet(ranges[0])
            else:
                write(batch, commit)
        finally:
            for df in held:
                df.unpersist()
        # The stream has moved on from earlier batches, so they are never repeated.
        for path in done:
            forget(session, path)
            committed.remove(path)

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/stream")
    return start_writer(writer.queryName(f"{name}_{abs(hash(folder)) % 10**8}"), spark, settings)


def valid_events(records: DataFrame) -> DataFrame:
    """Valid records of a micro-batch as raw-table rows, stamped with the batch's time."""
    return M.parsed_events(records, F.col("received"))


def start_ingest(
    spark: SparkSession,
    source: M.TopicSource,
    layout: Layout,
    settings: StreamSettings = StreamSettings(),
) -> list[StreamingQuery]:
    """Start the stream that fills the raw, anomaly and quarantine tables; returns the running queries."""
    if settings.register_tables:
        ensure_tables(spark, layout, settings.database_prefix)

    def write(records: DataFrame, commit: Commit) -> None:
        events = valid_events(records)
        append_batch(schemas.conform(events, schemas.RAW_EVENTS_SCHEMA), layout, RAW_EVENTS, commit("raw_events"), "event_date")
        append_batch(anomaly_rows(events), layout, ANOMALY_EVENTS, commit("anomaly_events"), "event_date")
        rejected = M.rejected_records(records).withColumn("reject_date", utc_date("msg_time"))
        append_once(rejected, layout.quarantine_path(), commit("rejected_messages"), "reject_date")

    return [follow_topic(spark, source, layout.checkpoint_path("ingest"), settings, write, "ingest")]


def await_ingest(queries: list[StreamingQuery], replay: bool) -> None:
    """Wait until the ingest ends and raise if any stream failed.

    In replay mode every query stops by itself once caught up.  Continuous
    streams end together: when any one ends or fails, the others are stopped.
    """
    if not queries:
        return
    if not replay:
        # Only this job's streams count: others of the session may have ended long ago.
        while all(q.isActive for q in queries):
            time.sleep(POLL_SECONDS)
        for q in queries:
            if q.isActive:
                q.stop()
    if replay:
        for q in queries:
            q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.name} failed: {err}")


# ------------------------------------------------------------------ alerts


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("anomaly_reason", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)


def alert_rows(events: DataFrame, level: str = "critical") -> DataFrame:
    """An alert per flagged event of severity ``level``: keyed by player, JSON value."""
    flagged = events.where(R.is_anomalous()).select(
        "event_id", "event_time", "player_id",
        R.anomaly_type().alias("anomaly_type"),
        R.anomaly_reason().alias("anomaly_reason"),
        R.severity().alias("severity"),
    ).where(F.col("severity") == F.lit(level))
    value = F.to_json(
        F.struct(
            "event_id", "player_id", "anomaly_type", "anomaly_reason", "severity",
            iso_utc_text("event_time").alias("event_time"),
        )
    )
    return flagged.select(
        "event_id", "event_time", "player_id", "anomaly_type", "anomaly_reason",
        F.col("player_id").cast("binary").alias("msg_key"),
        F.encode(value, "UTF-8").alias("msg_value"),
    )


def start_alerts(
    spark: SparkSession,
    source: M.TopicSource,
    path: str,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
    kafka_servers: str | None = None,
    alert_topic: str = "anomaly.alerts",
) -> StreamingQuery:
    """Publish critical anomalies as they stream in.

    With ``kafka_servers`` the alerts go to ``alert_topic`` on those brokers
    (key = player id, value = JSON), at least once; otherwise they are appended to the
    folder ``path`` with their columns, exactly once.
    """

    def write(records: DataFrame, commit: Commit) -> None:
        alerts = alert_rows(valid_events(records))
        if kafka_servers:
            M.to_kafka_columns(alerts).write.format("kafka").options(**M.kafka_sink_options(kafka_servers, alert_topic)).save()
        else:
            append_once(alerts, path, commit("alerts"))

    return follow_topic(spark, source, checkpoint, settings, write, "alerts")


def raw_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """The raw table a stream wrote."""
    return read_table(spark, layout, RAW_EVENTS)


def anomaly_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """The anomaly table a stream wrote."""
    return read_table(spark, layout, ANOMALY_EVENTS)


def ingested_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows of the raw, anomaly and quarantine tables per UTC day: ``table_name``, ``day``, ``rows``."""
    rejected = read_parquet_folder(spark, layout.quarantine_path(), schemas.REJECTED_SCHEMA)
    days = [
        raw_table(spark, layout).select(F.lit("raw").alias("table_name"), F.col("event_date").alias("day")),
        anomaly_table(spark, layout).select(F.lit("anomaly"), "event_date"),
        rejected.select(F.lit("quarantine"), "reject_date"),
    ]
    return days[0].union(days[1]).union(days[2]).groupBy("table_name", "day").agg(F.count("*").alias("rows"))
