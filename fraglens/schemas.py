"""Fixed schemas of the event payload and the three warehouse tables.

Each schema is defined once here; parsers, writers and ``conform`` use it so the
column order and types never drift between the stream, the batch jobs and the
stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six payload fields every producer must send.
REQUIRED_FIELDS = ("event_id", "event_time", "player_id", "session_id", "match_id", "event_type")

# The 29 payload fields in wire order, with their types.  event_time travels as ISO-8601 text.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("event_id", T.StringType()),
    ("event_time", T.StringType()),
    ("player_id", T.StringType()),
    ("session_id", T.StringType()),
    ("match_id", T.StringType()),
    ("event_type", T.StringType()),
    ("position_x", T.DoubleType()),
    ("position_y", T.DoubleType()),
    ("position_z", T.DoubleType()),
    ("rotation_yaw", T.DoubleType()),
    ("rotation_pitch", T.DoubleType()),
    ("health", T.IntegerType()),
    ("ammo", T.IntegerType()),
    ("weapon_id", T.StringType()),
    ("team_id", T.IntegerType()),
    ("is_alive", T.BooleanType()),
    ("kills", T.IntegerType()),
    ("deaths", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("damage_dealt", T.IntegerType()),
    ("damage_taken", T.IntegerType()),
    ("movement_speed", T.DoubleType()),
    ("reaction_time_ms", T.IntegerType()),
    ("accuracy", T.DoubleType()),
    ("headshot_ratio", T.DoubleType()),
    ("view_angle_change", T.DoubleType()),
    ("distance_traveled", T.DoubleType()),
    ("client_version", T.StringType()),
    ("region", T.StringType()),
)

EVENT_FIELD_NAMES = tuple(name for name, _ in EVENT_FIELDS)

# Name of the column that receives a record Spark's JSON reader could not type.
CORRUPT_COLUMN = "_corrupt_record"

# Wire schema: what from_json parses a message value into.
EVENT_JSON_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in EVENT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def _typed_event_fields() -> list[T.StructField]:
    out = []
    for name, dtype in EVENT_FIELDS:
        if name == "event_time":
            dtype = T.TimestampType()
        out.append(T.StructField(name, dtype))
    return out


# bronze raw table: the typed payload, the receive time third, the partition day last.
RAW_EVENTS_SCHEMA = T.StructType(
    _typed_event_fields()[:2]
    + [T.StructField("event_received", T.TimestampType())]
    + _typed_event_fields()[2:]
    + [T.StructField("event_date", T.DateType())]
)

# silver anomaly table: evidence of one flagged event.
ANOMALY_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("anomaly_reason", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("original_accuracy", T.DoubleType()),
        T.StructField("original_reaction_time_ms", T.IntegerType()),
        T.StructField("original_movement_speed", T.DoubleType()),
        T.StructField("original_headshot_ratio", T.DoubleType()),
        T.StructField("original_view_angle_change", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# silver feature table: one row per player and UTC day.
PLAYER_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("feature_date", T.DateType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("total_sessions", T.IntegerType()),
        T.StructField("total_matches", T.IntegerType()),
        T.StructField("total_events", T.IntegerType()),
        T.StructField("total_kills", T.IntegerType()),
        T.StructField("total_deaths", T.IntegerType()),
        T.StructField("total_assists", T.IntegerType()),
        T.StructField("kd_ratio", T.DoubleType()),
        T.StructField("avg_accuracy", T.DoubleType()),
        T.StructField("avg_reaction_time_ms", T.DoubleType()),
        T.StructField("avg_movement_speed", T.DoubleType()),
        T.StructField("avg_headshot_ratio", T.DoubleType()),
        T.StructField("max_accuracy", T.DoubleType()),
        T.StructField("min_reaction_time_ms", T.IntegerType()),
        T.StructField("max_movement_speed", T.DoubleType()),
        T.StructField("total_anomalies", T.IntegerType()),
        T.StructField("anomaly_types", T.ArrayType(T.StringType())),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

# A message topic in its landed (table) form.
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# Manual review outcomes.
REVIEW_VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("cheat_kind", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


#: Topic records that cannot become raw events, partitioned by the UTC day of their broker time.
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("reject_date", T.DateType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    Missing columns become typed NULLs, so a writer never depends on the order
    in which an upstream step happened to add columns.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        source = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)
