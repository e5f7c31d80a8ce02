"""The event topic: read, validate, parse, quarantine and publish messages.

A message carries a key (UTF-8 player id) and a value (UTF-8 JSON of one
event).  Inside this library a topic is always seen in its *landed* form:

    msg_offset BIGINT, topic_partition INT, topic STRING,
    msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP

Kafka's own columns are renamed to that form on read, and a folder of Parquet
files in that form is a stand-in topic for replays and tests.

Validation gives every record exactly one outcome: it becomes a raw event, or it
is rejected with the first reason that applies:

* ``malformed_json``: the value is NULL, empty, not valid UTF-8, not a JSON
  object, or a present field does not fit its type;
* ``missing_field``: a required field is absent or null;
* ``bad_event_time``: event_time is not ISO-8601 with a zone, or is not a real instant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraglens import schemas
from fraglens.functions.time import iso_utc_text, parse_event_time, run_timestamp, utc_date
from fraglens.sources.landings import MESSAGE_KEYS, first_landings, relanded
from fraglens.sources.workspace import stored

_ENVELOPE = T.StructType(
    [
        T.StructField("p", T.ArrayType(T.StructType([f for f in schemas.EVENT_JSON_SCHEMA if f.name != schemas.CORRUPT_COLUMN]))),
        T.StructField(schemas.CORRUPT_COLUMN, T.StringType()),
    ]
)

_INNER = T.StructType(
    [
        T.StructField("p", T.StructType([T.StructField("q", T.StructType([T.StructField("event_id", T.StringType())]))])),
        T.StructField(schemas.CORRUPT_COLUMN, T.StringType()),
    ]
)

REASON_MALFORMED = "malformed_json"
REASON_MISSING = "missing_field"
REASON_BAD_TIME = "bad_event_time"


@dataclass(frozen=True)
class TopicSource:
    """Where a topic is read from: a Kafka cluster or a folder of landed files."""

    kind: str  # "kafka" or "files"
    location: str  # bootstrap servers, or a folder
    topic: str = "game.telemetry.v2"
    file_glob: str | None = None
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def kafka_options(self) -> dict[str, str]:
        """Reader options for Spark's Kafka source (the connector jar is not bundled)."""
        opts = {
            "kafka.bootstrap.servers": self.location,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # Records deleted by retention must not stop the job.
            "failOnDataLoss": "false",
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        opts.update(self.extra)
        return opts


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def read_messages(spark: SparkSession, source: TopicSource, streaming: bool = False) -> DataFrame:
    """Read a topic, bounded or as a stream, in its landed form."""
    if source.kind == "kafka":
        reader = spark.readStream if streaming else spark.read
        return _from_kafka(reader.format("kafka").options(**source.kafka_options()).load())
    if source.kind != "files":
        raise ValueError(f"unknown topic source {source.kind!r}")
    reader = (spark.readStream if streaming else spark.read).schema(schemas.MESSAGES_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if streaming and source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.location).select(*schemas.MESSAGES_SCHEMA.fieldNames())


def landed_file_source(path: str) -> TopicSource:
    """A topic landed as Parquet at ``path``: a folder, or one ``name.parquet`` file in a folder."""
    if path.endswith(".parquet"):
        folder, _, name = path.rpartition("/")
        return TopicSource("files", folder, file_glob=name)
    return TopicSource("files", path)


def drop_relanded(messages: DataFrame) -> DataFrame:
    """Count each record of a bounded topic once when the landing wrote it twice.

    The repeated keys are found first and stored; only records that have copies are
    shuffled with their payload.
    """
    return first_landings(messages, stored(relanded(messages), "relanded"))


def _required_missing() -> Column:
    cond = None
    for name in schemas.REQUIRED_FIELDS:
        c = F.col(f"payload.{name}").isNull()
        cond = c if cond is None else cond | c
    return cond


def decode_messages(messages: DataFrame) -> DataFrame:
    """Attach the parsed payload, the parsed event time and the rejection reason.

    Adds ``payload`` (struct of the 29 wire fields), ``parsed_time`` and
    ``reject_reason`` (NULL for a valid record).  One ``from_json`` per record.
    """
    text = F.col("msg_value").cast("string")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    # Parsed as the only element of an array: text after the object, a second object or
    # an array at the root would otherwise pass unnoticed.
    parsed = F.from_json(F.concat(F.lit('{"p":['), text, F.lit("]}")), _ENVELOPE, options)
    # Text with a closing bracket can end that array and go on, but then it does not fit between these braces.
    nested = F.from_json(F.concat(F.lit('{"p":{"q":'), text, F.lit("}}")), _INNER, options)
    enveloped = messages.select("*", text.alias("raw_text"), parsed.alias("_envelope"))
    one = F.col(f"_envelope.{schemas.CORRUPT_COLUMN}").isNull() & (F.size("_envelope.p") == 1)
    whole = one & (~F.contains(text, F.lit("]")) | nested[schemas.CORRUPT_COLUMN].isNull())
    with_payload = enveloped.select("*", F.when(whole, F.col("_envelope.p")[0]).alias("payload")).drop("_envelope")
    parsed_time = parse_event_time(F.col("payload.event_time"))
    malformed = (
        F.col("msg_value").isNull()
        | ~F.is_valid_utf8(F.col("raw_text"))
        | (F.trim(F.col("raw_text")) == F.lit(""))
        | F.col("payload").isNull()
    )
    reason = (
        F.when(malformed, F.lit(REASON_MALFORMED))
        .when(_required_missing(), F.lit(REASON_MISSING))
        .when(parsed_time.isNull(), F.lit(REASON_BAD_TIME))
    )
    return with_payload.select("*", parsed_time.alias("parsed_time"), reason.alias("reject_reason"))


def parsed_events(decoded: DataFrame, received: Column | None = None) -> DataFrame:
    """Valid records as raw-table rows: 29 typed fields, receive time and event day.

    ``received`` stamps ``event_received``; it defaults to the processing time.
    The message key is ignored: the payload's player_id is the identity.
    """
    if received is None:
        received = F.current_timestamp()
    cols = []
    for name in schemas.RAW_EVENTS_SCHEMA.fieldNames():
        if name == "event_time":
            cols.append(F.col("parsed_time").alias("event_time"))
        elif name == "event_received":
            cols.append(received.alias("event_received"))
        elif name == "event_date":
            cols.append(utc_date("parsed_time").alias("event_date"))
        else:
            cols.append(F.col(f"payload.{name}").alias(name))
    return decoded.where(F.col("reject_reason").isNull()).select(*cols)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Invalid records with their reason and the value as text (bad bytes become U+FFFD)."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "topic",
        "topic_partition",
        "msg_offset",
        "msg_time",
        F.col("reject_reason").alias("reason"),
        F.make_valid_utf8(F.col("raw_text")).alias("raw_value"),
    )


def ingest_events(messages: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Bounded landed messages to raw-table rows, each record once; late and repeated events kept."""
    return parsed_events(decode_messages(drop_relanded(messages)), run_timestamp(now))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Bounded landed messages that cannot become raw events, each once, with a reason.

    The records are decoded first and only the rejected ones (a small share) are
    de-duplicated, so the shuffle carries them alone; copies of a record are
    identical, so they are rejected alike.
    """
    return rejected_records(decode_messages(messages)).dropDuplicates(MESSAGE_KEYS)


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Valid records whose key is missing or names another player than the payload, each record once.

    Records are decoded and compared first; only the mismatches are
    de-duplicated, so the shuffle carries few rows.
    """
    decoded = decode_messages(messages).where(F.col("reject_reason").isNull())
    key_text = F.col("msg_key").cast("string")
    mismatched = decoded.where(F.col("msg_key").isNull() | (key_text != F.col("payload.player_id"))).select(
        "topic", "topic_partition", "msg_offset",
        key_text.alias("key_text"),
        F.col("payload.player_id").alias("player_id"),
    )
    return mismatched.dropDuplicates(MESSAGE_KEYS).select("topic_partition", "msg_offset", "key_text", "player_id")


def encode_events(events: DataFrame) -> DataFrame:
    """Raw events to topic messages: key = player id bytes, value = the event as JSON bytes.

    event_time is written as ISO-8601 UTC text with six fraction digits; NULL
    fields are omitted; NaN is written so that parsing gives NaN back.
    ``event_received`` and ``event_date`` stay out of the message.
    """
    fields = []
    for name in schemas.EVENT_FIELD_NAMES:
        if name == "event_time":
            fields.append(iso_utc_text("event_time").alias(name))
        else:
            fields.append(F.col(name))
    value = F.to_json(F.struct(*fields))
    return events.where(F.col("event_id").isNotNull()).select(
        F.col("player_id").cast("binary").alias("msg_key"),
        F.encode(value, "UTF-8").alias("msg_value"),
    )


def write_messages(
    messages: DataFrame, target: str, topic: str = "game.telemetry.v2", kind: str = "files"
) -> None:
    """Publish ``msg_key``/``msg_value`` messages.

    ``kind="kafka"`` sends them to the topic on the brokers ``target`` (the
    connector jar must be on the classpath).  ``kind="files"`` appends them to the
    folder ``target`` in the topic's landed form: ``topic_partition`` is the Spark
    partition id and ``msg_offset`` a position unique within it, as a producer
    appending to a topic would see them.
    """
    if kind == "kafka":
        to_kafka_columns(messages).write.format("kafka").options(**kafka_sink_options(target, topic)).save()
        return
    if kind != "files":
        raise ValueError(f"unknown topic sink {kind!r}")
    landed = messages.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.spark_partition_id().alias("topic_partition"),
        F.lit(topic).alias("topic"),
        "msg_key",
        "msg_value",
        F.current_timestamp().alias("msg_time"),
    )
    landed.write.mode("append").parquet(target)


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Writer options to publish ``key``/``value`` columns to Kafka."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Rename ``msg_key``/``msg_value`` to the ``key``/``value`` columns Kafka writes."""
    return messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
