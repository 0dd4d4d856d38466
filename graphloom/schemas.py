"""Record schemas of the four event kinds and of the topic log.

Event values are JSON objects; these schemas decode them. Time fields are read
as text and parsed separately so that an unparsable time becomes null without
touching the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
PROPERTIES = T.MapType(S, S, True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENVELOPE = (("schema_version", S), ("event_time", S))

NODE_EVENT = _struct(
    ("id", S), ("type", S), ("label", S), ("file_path", S), ("ast_path", S),
    ("start_line", I), ("start_column", I), ("end_line", I), ("end_column", I),
    ("code", S), ("properties", PROPERTIES), *ENVELOPE,
)
EDGE_EVENT = _struct(
    ("id", S), ("source_id", S), ("target_id", S), ("type", S), ("properties", PROPERTIES), *ENVELOPE,
)
METADATA_EVENT = _struct(
    ("id", S), ("file_path", S), ("size_bytes", L), ("sha256", S), ("num_lines", I),
    ("processed_at", S), ("status", S), *ENVELOPE,
)
ERROR_EVENT = _struct(
    ("id", S), ("file_path", S), ("error_message", S), ("error_type", S),
    ("stack_trace", S), ("occurred_at", S), *ENVELOPE,
)

# Topic names and the event schema carried by each.
NODES_TOPIC, EDGES_TOPIC, METADATA_TOPIC, ERRORS_TOPIC = (
    "cpg-nodes", "cpg-edges", "cpg-metadata", "cpg-errors",
)
EVENT_SCHEMAS = {
    NODES_TOPIC: NODE_EVENT,
    EDGES_TOPIC: EDGE_EVENT,
    METADATA_TOPIC: METADATA_EVENT,
    ERRORS_TOPIC: ERROR_EVENT,
}
# Fields besides ``id`` a record must carry to be usable, per topic.
REQUIRED_FIELDS = {METADATA_TOPIC: ("file_path",)}
# Time fields held as ISO-8601 text in events.
TIME_FIELDS = ("event_time", "processed_at", "occurred_at")

# Spark's Kafka source columns, as stored in topic folders.
TOPIC_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", S, True),
        T.StructField("partition", I, True),
        T.StructField("offset", L, True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", I, True),
    ]
)
