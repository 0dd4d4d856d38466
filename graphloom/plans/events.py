"""Decoding and checking the event log.

The same column expressions decode a batch read and a stream: bytes -> UTF-8
text -> JSON object -> typed columns. A message is *malformed* when its value is
not UTF-8 JSON text of an object or lacks the id (metadata also the file path);
all its event columns are then null, and it never reaches a store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.sql_text import LOG_CTE as _LOG
from graphloom.functions.sql_text import field as _field
from graphloom.functions.sql_text import good as _good
from graphloom.functions.sql_text import int_field as _int
from graphloom.functions.sql_text import time_field as _time
from graphloom.functions.text import lenient_text, text_or_null
from graphloom.schemas import (
    EDGES_TOPIC, ERRORS_TOPIC, EVENT_SCHEMAS, METADATA_TOPIC, NODES_TOPIC,
    REQUIRED_FIELDS, TIME_FIELDS,
)

ENVELOPE_KEYS = ("event_time", "schema_version")


def value_text(df_value: Column) -> Column:
    return text_or_null(df_value)


def _only_object(text: Column, schema: T.StructType) -> Column:
    """An array of one: the fields of a text that is one JSON object and nothing else, or null.

    Read as the only element of an array, a text with anything after the object fails.
    """
    inside = F.concat(F.lit("["), text, F.lit("]"))
    found = F.from_json(inside, T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.transform(F.array(found), lambda f: F.when(F.size(f) == 1, f[0]))


def json_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else; null for any other text."""
    return _only_object(text, schema)[0]


def json_text(value: Column) -> Column:
    """A field read as a variant, if it is text; null for numbers, objects and the like."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def event_row(text: Column, schema: T.StructType) -> Column:
    """``json_object`` as a generator of one row, with the id as text: filters on it stay above, so each text is parsed once.

    The id leaves here as text because Spark takes a variant for 2 KB when it estimates sizes. Rows
    without it would then seem so small that joins send whole tables to every task.
    """
    as_sent = T.StructType([T.StructField(f.name, T.VariantType() if f.name == "id" else f.dataType) for f in schema])
    fields = lambda e: F.struct(*[(json_text(e["id"]) if n == "id" else e[n]).alias(n) for n in schema.names])
    return F.explode(F.transform(_only_object(text, as_sent), lambda e: F.when(e.isNotNull(), fields(e))))


ID_ONLY = T.StructType([T.StructField("id", T.VariantType()), T.StructField("file_path", T.StringType())])


def json_keys(value: Column) -> Column:
    """Top-level keys of a JSON object text; null for anything that is not an object."""
    return F.when(json_object(value, ID_ONLY).isNotNull(), F.json_object_keys(value))


def decode_topic(raw: DataFrame, topic: str) -> DataFrame:
    """Typed rows of one topic: partition, offset, the event's fields, malformed.

    Repeats are kept. Integer fields accept only JSON integers that fit; time
    fields are ISO-8601 text parsed to timestamps (null if unparsable).
    """
    schema = EVENT_SCHEMAS[topic]
    parsed = raw.filter(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", "key", event_row(value_text(F.col("value")), schema).alias("_e"),
    )
    # One JSON parse per message: only the text of an object gives an id.
    ok = F.col("_e.id").isNotNull()
    for field in REQUIRED_FIELDS.get(topic, ()):
        ok = ok & F.col(f"_e.{field}").isNotNull()
    cols = []
    for f in schema.fields:
        c = F.col(f"_e.{f.name}")
        if f.name in TIME_FIELDS:
            c = F.try_to_timestamp(c)
        if f.name == "properties" and topic == EDGES_TOPIC:
            c = c.getItem("callee")
            cols.append(F.when(ok, c).alias("callee"))
            continue
        cols.append(F.when(ok, c).alias(f.name))
    return parsed.select("partition", "offset", "timestamp", "key", *cols, (~ok).alias("malformed"))


def decoded_columns(topic: str) -> list[str]:
    """Output columns of ``decode_topic`` without the raw key and timestamp."""
    names = [f.name for f in EVENT_SCHEMAS[topic].fields]
    if topic == EDGES_TOPIC:
        names = [("callee" if n == "properties" else n) for n in names]
    return ["partition", "offset", *names, "malformed"]


def good_events(raw: DataFrame, topic: str) -> DataFrame:
    """Rows a store accepts: non-null key and a well-formed event."""
    return decode_topic(raw, topic).filter(F.col("key").isNotNull() & ~F.col("malformed"))


def read_log_text(raw: DataFrame) -> DataFrame:
    """Every log row with key and value as UTF-8 text (null when null or invalid)."""
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        text_or_null(F.col("key")).alias("key_text"),
        text_or_null(F.col("value")).alias("value_text"),
    )


def contract_violations(raw: DataFrame) -> DataFrame:
    """Every JSON-object message missing schema_version or event_time (all rows checked)."""
    envelope = F.array(*[F.lit(k) for k in ENVELOPE_KEYS])
    return (
        raw.select("topic", "partition", "offset", json_keys(value_text(F.col("value"))).alias("_keys"))
        .filter(F.col("_keys").isNotNull())
        .select("topic", "partition", "offset", F.array_sort(F.array_except(envelope, F.col("_keys"))).alias("missing"))
        .filter(F.size("missing") > 0)
    )


def with_faults(raw: DataFrame) -> DataFrame:
    """``raw`` with a column ``reason``: why no store takes the message, null for good ones.

    It is 'null_key', else 'bad_json', else 'missing_id' (for metadata also a missing
    file_path).
    """
    parsed = raw.select("*", event_row(value_text(F.col("value")), ID_ONLY).alias("_e"))
    return parsed.withColumn("reason", _fault(F.col("_e"))).drop("_e")


def _fault(parsed: Column) -> Column:
    """Why no store takes a message, from its parsed fields; null for good ones."""
    has_id = parsed["id"].isNotNull() & ((F.col("topic") != METADATA_TOPIC) | parsed["file_path"].isNotNull())
    return (
        F.when(F.col("key").isNull(), "null_key")
        .when(has_id, None)
        .when(parsed.isNull(), "bad_json")
        .otherwise("missing_id")
    )


def decoded_events(raw: DataFrame) -> DataFrame:
    """The messages of all event topics, each parsed once: the fields of every kind of event, and ``reason``.

    ``reason`` tells why no store takes a message, as in ``with_faults``. Bad messages
    have no fields but ``key_text`` and ``value_text``, which good ones lack.
    """
    fields = {f.name: f.dataType for schema in EVENT_SCHEMAS.values() for f in schema}
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
    parsed = raw.filter(F.col("topic").isin(*EVENT_SCHEMAS)).select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        event_row(value_text(F.col("value")), schema).alias("_e"),
    )
    judged = parsed.withColumn("reason", _fault(F.col("_e")))
    good = F.col("reason").isNull()
    columns = []
    for name in fields:
        value = F.col(f"_e.{name}")
        columns.append(F.when(good, F.try_to_timestamp(value) if name in TIME_FIELDS else value).alias(name))
    callee = F.when(good & (F.col("topic") == EDGES_TOPIC), F.col("_e.properties")["callee"]).alias("callee")
    texts = [F.when(~good, lenient_text(F.col(name))).alias(f"{name}_text") for name in ("key", "value")]
    return judged.select("topic", "partition", "offset", "timestamp", *columns, callee, *texts, "reason")


def bad_events(raw: DataFrame) -> DataFrame:
    """Dead-letter rows: null key, value that is not a JSON object, or no id."""
    return with_faults(raw).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset",
        lenient_text(F.col("key")).alias("key_text"),
        lenient_text(F.col("value")).alias("value_text"),
        "reason",
    )


def topic_offsets(raw: DataFrame, config: DataFrame, with_records: bool = False) -> DataFrame:
    """Per configured topic: summed first and end offsets per partition, and their span.

    Offsets are aggregated per (topic, partition) first (map-side partial
    aggregation), then summed per topic; topics without rows get zeros.
    """
    per_partition = raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("b"), (F.max("offset") + 1).alias("e"), F.count(F.lit(1)).alias("n")
    )
    per_topic = per_partition.groupBy("topic").agg(
        F.sum("b").alias("begin"), F.sum("e").alias("end"), F.sum("n").alias("records")
    )
    zero = F.lit(0).cast("bigint")
    out = config.select("topic").distinct().join(per_topic, "topic", "left").select(
        "topic",
        F.coalesce(F.col("begin"), zero).cast("bigint").alias("begin"),
        F.coalesce(F.col("end"), zero).cast("bigint").alias("end"),
        F.coalesce(F.col("records"), zero).cast("bigint").alias("records"),
    ).withColumn("messages", F.col("end") - F.col("begin"))
    cols = ["topic", "begin", "end", "messages"] + (["records"] if with_records else [])
    return out.select(*cols)


def verify_topics(raw: DataFrame, config: DataFrame) -> DataFrame:
    """Offsets, counts and an envelope verdict per configured topic, over all rows."""
    offsets = topic_offsets(raw, config, with_records=True)
    keys = json_keys(value_text(F.col("value")))
    has_envelope = F.array_contains(keys, "schema_version") & F.array_contains(keys, "event_time")
    envelope = raw.select("topic", keys.alias("_k"), has_envelope.alias("_ok")).filter(
        F.col("_k").isNotNull()
    ).groupBy("topic").agg(F.bool_and("_ok").alias("envelope_ok"))
    return offsets.join(envelope, "topic", "left").select(
        "topic", "begin", "end", "messages", "records",
        F.coalesce(F.col("envelope_ok"), F.lit(True)).alias("envelope_ok"),
    )


def first_message_per_topic(raw: DataFrame) -> DataFrame:
    """Each topic's row with the lowest offset (ties: lowest partition).

    ``min_by`` is a partial aggregate: one candidate per topic per task is all
    that crosses the shuffle.
    """
    first = raw.groupBy("topic").agg(
        F.min_by(F.struct("partition", "offset", "key", "value"), F.struct("offset", "partition")).alias("m")
    )
    return first.select(
        "topic", "m.partition", "m.offset",
        text_or_null(F.col("m.key")).alias("key_text"),
        text_or_null(F.col("m.value")).alias("value_text"),
    )


def duplicate_message_counts(raw: DataFrame) -> DataFrame:
    """Per topic: keyed messages, distinct keys, surplus, and exact producer retries.

    An exact copy repeats the (key, value, timestamp) of a row with a lower offset
    in the same topic partition, so copies = rows - groups over those columns. To
    avoid shuffling every message value, rows are first grouped without the value;
    only the few (topic, partition, key, timestamp) groups holding more than one
    row are then re-read with their values and grouped exactly. No window, no
    pairwise comparison.
    """
    keyed = raw.filter(F.col("key").isNotNull())
    slot = ["topic", "partition", "key", "timestamp"]
    crowded = keyed.groupBy(*slot).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*slot)
    copies = (
        keyed.join(crowded, slot, "left_semi")
        .groupBy(*slot, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("topic")
        .agg(F.sum(F.col("n") - 1).alias("exact_copies"))
    )
    counts = keyed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("distinct_keys")
    )
    return counts.join(copies, "topic", "left").select(
        "topic", "messages", "distinct_keys",
        (F.col("messages") - F.col("distinct_keys")).alias("surplus"),
        F.coalesce(F.col("exact_copies"), F.lit(0)).cast("bigint").alias("exact_copies"),
    )


def latest_by_arrival(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key: its latest arrival (highest offset, then highest partition).

    ``max_by`` over a struct is a partial aggregate, so repeated messages are
    reduced map-side before the shuffle on the key.
    """
    keys = [key] if isinstance(key, str) else key
    payload = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct("offset", "partition")).alias("_r")
    ).select(*keys, "_r.*")


def error_type_counts(raw: DataFrame) -> DataFrame:
    """Failed files per error type, each file counted once at its latest error."""
    latest = latest_by_arrival(
        good_events(raw, ERRORS_TOPIC).filter(F.col("file_path").isNotNull())
        .select("file_path", "error_type", "offset", "partition"),
        "file_path",
    )
    return latest.groupBy("error_type").agg(F.count(F.lit(1)).alias("files"))


def file_version_history(raw: DataFrame) -> DataFrame:
    """Per file: metadata publications, distinct hashes, first and last processing time."""
    good = good_events(raw, METADATA_TOPIC)
    return good.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("publications"),
        F.count_distinct("sha256").alias("distinct_hashes"),
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
        F.max_by("sha256", F.struct("offset", "partition")).alias("latest_sha256"),
    )


def duplicate_node_ids(raw: DataFrame, node_store: DataFrame) -> DataFrame:
    """Ids repeated in the node topic, surplus node rows, and ids repeated in the store."""
    logged = decode_topic(raw, NODES_TOPIC).filter(~F.col("malformed")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n")
    )
    stored = node_store.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    rows = logged.select(F.lit(True).alias("in_log"), "n").unionByName(
        stored.select(F.lit(False).alias("in_log"), "n")
    )
    log_side, n = F.col("in_log"), F.col("n")
    return rows.agg(
        F.count_if(log_side & (n > 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(log_side, n - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count_if(~log_side & (n > 1)).alias("stored_duplicates"),
    )


__all__ = [
    "NODES_TOPIC", "EDGES_TOPIC", "METADATA_TOPIC", "ERRORS_TOPIC",
    "decode_topic", "decoded_columns", "good_events", "read_log_text", "contract_violations",
    "bad_events", "topic_offsets", "verify_topics", "first_message_per_topic",
    "duplicate_message_counts", "latest_by_arrival", "error_type_counts",
    "file_version_history", "duplicate_node_ids", "first_rows",
]


# ---- reference SQL (DuckDB, over the tables topic_log and topic_config) ----------------
READ_TOPIC_LOG_SQL = f"""
WITH {_LOG}
SELECT topic, "partition", "offset", "timestamp", key_text, value_text FROM objects
"""

TOPIC_OFFSETS_SQL = """
WITH per_partition AS (
    SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM topic_log GROUP BY ALL
), per_topic AS (
    SELECT topic, sum(b) AS b, sum(e) AS e FROM per_partition GROUP BY topic
)
SELECT c.topic, coalesce(p.b, 0)::BIGINT AS "begin", coalesce(p.e, 0)::BIGINT AS "end",
       (coalesce(p.e, 0) - coalesce(p.b, 0))::BIGINT AS messages
FROM (SELECT DISTINCT topic FROM topic_config) c LEFT JOIN per_topic p USING (topic)
"""

FIRST_MESSAGE_PER_TOPIC_SQL = f"""
WITH {_LOG}
SELECT topic, arg_min_null("partition", ("offset", "partition")) AS "partition", min("offset") AS "offset",
       arg_min_null(key_text, ("offset", "partition")) AS key_text,
       arg_min_null(value_text, ("offset", "partition")) AS value_text
FROM log GROUP BY topic
"""

DUPLICATE_MESSAGE_COUNTS_SQL = """
WITH keyed AS (SELECT * FROM topic_log WHERE key IS NOT NULL),
copies AS (
    SELECT topic, sum(n - 1) AS exact_copies FROM (
        SELECT topic, "partition", key, value, "timestamp", count(*) AS n FROM keyed GROUP BY ALL
    ) GROUP BY topic
)
SELECT topic, count(*)::BIGINT AS messages, count(DISTINCT key)::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT key))::BIGINT AS surplus, any_value(c.exact_copies)::BIGINT AS exact_copies
FROM keyed JOIN copies c USING (topic) GROUP BY topic
"""

EVENT_CONTRACT_VIOLATIONS_SQL = f"""
WITH {_LOG},
keyed AS (SELECT topic, "partition", "offset", json_keys(js) AS k FROM objects WHERE is_object)
SELECT topic, "partition", "offset",
       list_sort(list_filter(['event_time', 'schema_version'], lambda x: NOT list_contains(k, x))) AS missing
FROM keyed
WHERE NOT list_contains(k, 'event_time') OR NOT list_contains(k, 'schema_version')
"""

ERROR_TYPE_COUNTS_SQL = f"""
WITH {_LOG},
good AS (
    SELECT {_field('file_path')} AS file_path, {_field('error_type')} AS error_type, "offset", "partition"
    FROM objects WHERE {_good('cpg-errors', ('file_path',))}
),
latest AS (SELECT file_path, arg_max_null(error_type, ("offset", "partition")) AS error_type FROM good GROUP BY file_path)
SELECT error_type, count(*)::BIGINT AS files FROM latest GROUP BY error_type
"""

FILE_VERSION_HISTORY_SQL = f"""
WITH {_LOG},
good AS (
    SELECT {_field('file_path')} AS file_path, {_field('sha256')} AS sha256,
           {_time('processed_at')} AS processed_at, "offset", "partition"
    FROM objects WHERE {_good('cpg-metadata', ('file_path',))}
)
SELECT file_path, count(*)::BIGINT AS publications, count(DISTINCT sha256)::BIGINT AS distinct_hashes,
       min(processed_at) AS first_processed, max(processed_at) AS last_processed,
       arg_max_null(sha256, ("offset", "partition")) AS latest_sha256
FROM good GROUP BY file_path
"""

DECODE_METADATA_EVENTS_SQL = f"""
WITH {_LOG},
rows AS (
    SELECT *, is_object AND {_field('id')} IS NOT NULL AND {_field('file_path')} IS NOT NULL AS ok
    FROM objects WHERE topic = 'cpg-metadata'
)
SELECT "partition", "offset",
       CASE WHEN ok THEN {_field('id')} END AS id,
       CASE WHEN ok THEN {_field('file_path')} END AS file_path,
       CASE WHEN ok THEN {_int('size_bytes', 64)} END AS size_bytes,
       CASE WHEN ok THEN {_field('sha256')} END AS sha256,
       CASE WHEN ok THEN {_int('num_lines')} END AS num_lines,
       CASE WHEN ok THEN {_time('processed_at')} END AS processed_at,
       CASE WHEN ok THEN {_field('status')} END AS status,
       CASE WHEN ok THEN {_field('schema_version')} END AS schema_version,
       CASE WHEN ok THEN {_time('event_time')} END AS event_time,
       NOT ok AS malformed
FROM rows
"""

DECODE_ERROR_EVENTS_SQL = f"""
WITH {_LOG},
rows AS (SELECT *, is_object AND {_field('id')} IS NOT NULL AS ok FROM objects WHERE topic = 'cpg-errors')
SELECT "partition", "offset",
       CASE WHEN ok THEN {_field('id')} END AS id,
       CASE WHEN ok THEN {_field('file_path')} END AS file_path,
       CASE WHEN ok THEN {_field('error_message')} END AS error_message,
       CASE WHEN ok THEN {_field('error_type')} END AS error_type,
       CASE WHEN ok THEN {_field('stack_trace')} END AS stack_trace,
       CASE WHEN ok THEN {_time('occurred_at')} END AS occurred_at,
       CASE WHEN ok THEN {_field('schema_version')} END AS schema_version,
       CASE WHEN ok THEN {_time('event_time')} END AS event_time,
       NOT ok AS malformed
FROM rows
"""

DECODE_EDGE_EVENTS_SQL = f"""
WITH {_LOG},
rows AS (SELECT *, is_object AND {_field('id')} IS NOT NULL AS ok FROM objects WHERE topic = 'cpg-edges')
SELECT "partition", "offset",
       CASE WHEN ok THEN {_field('id')} END AS id,
       CASE WHEN ok THEN {_field('source_id')} END AS source_id,
       CASE WHEN ok THEN {_field('target_id')} END AS target_id,
       CASE WHEN ok THEN {_field('type')} END AS type,
       CASE WHEN ok THEN {_field('properties.callee')} END AS callee,
       CASE WHEN ok THEN {_field('schema_version')} END AS schema_version,
       CASE WHEN ok THEN {_time('event_time')} END AS event_time,
       NOT ok AS malformed
FROM rows
"""


def first_rows(df: DataFrame, by: list[str], order: list[str], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (ties broken by the order columns given).

    ``row_number() <= n`` is planned with a per-group limit below the shuffle
    (WindowGroupLimit), so only ``n`` rows per group and task cross the network,
    however large a group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")

DECODE_NODE_EVENTS_SQL = f"""
WITH {_LOG},
rows AS (SELECT *, is_object AND {_field('id')} IS NOT NULL AS ok FROM objects WHERE topic = 'cpg-nodes')
SELECT "partition", "offset",
       CASE WHEN ok THEN {_field('id')} END AS id,
       CASE WHEN ok THEN {_field('type')} END AS type,
       CASE WHEN ok THEN {_field('label')} END AS label,
       CASE WHEN ok THEN {_field('file_path')} END AS file_path,
       CASE WHEN ok THEN {_field('ast_path')} END AS ast_path,
       CASE WHEN ok THEN {_int('start_line')} END AS start_line,
       CASE WHEN ok THEN {_int('start_column')} END AS start_column,
       CASE WHEN ok THEN {_int('end_line')} END AS end_line,
       CASE WHEN ok THEN {_int('end_column')} END AS end_column,
       CASE WHEN ok THEN {_field('code')} END AS code,
       CASE WHEN ok AND json_type(js, '$.properties') = 'OBJECT'
            THEN json_transform(json_extract(js, '$.properties'), '"MAP(VARCHAR, VARCHAR)"') END AS properties,
       CASE WHEN ok THEN {_field('schema_version')} END AS schema_version,
       CASE WHEN ok THEN {_time('event_time')} END AS event_time,
       NOT ok AS malformed
FROM rows
"""
