"""Which fields and value types the topic's payloads really hold, whatever schema they should have."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens import schemas

#: JSON types by the Python type that the decoder gives. Numbers are not converted, only told apart.
JSON_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=lambda _: 0.0)


def json_object(value: bytes | None) -> dict:
    """The object that ``value`` is as a whole; empty if it is not valid UTF-8 or not exactly one object."""
    try:
        found = _DECODER.decode((value or b"").decode())
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for value, at in zip(batch["msg_value"].to_pylist(), batch["at"].to_pylist()):
            for field, content in json_object(value).items():
                seen = found.setdefault((field, JSON_TYPES[type(content)]), [0, at, at])
                seen[0] += 1
                seen[1], seen[2] = min(seen[1], at), max(seen[2], at)
        rows = [(field, kind, *seen) for (field, kind), seen in found.items()]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 3)],
            ["field", "json_type", "n", "first", "last"],
        )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per top-level field and JSON type: records that hold it, their first and last broker time.

    ``messages`` must hold each record once. Records that are not one JSON object are left
    out; ``in_schema`` tells whether the event schema has the field. Counts leave each
    batch as one row for a field and type, so payloads are not shuffled.
    """
    counted = messages.select("msg_value", F.unix_micros("msg_time").alias("at")).mapInArrow(
        _count_fields, "field string, json_type string, n long, first long, last long"
    )
    return counted.groupBy("field", "json_type").agg(
        F.sum("n").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
        F.first(F.col("field").isin(list(schemas.EVENT_FIELD_NAMES))).alias("in_schema"),
    )
