"""The event log over time: what each publication changed, and which messages stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.sql_text import LOG_CTE, field, good, time_field
from graphloom.plans.events import good_events, latest_by_arrival, with_faults
from graphloom.schemas import METADATA_TOPIC, NODES_TOPIC
from graphloom.session import materialize


def graph_change_history(raw: DataFrame) -> DataFrame:
    """Per publication of a file (its path and event time): nodes, and those added and removed since the last one.

    Each node looks only at its own publications, so no two versions of a file are
    joined. ``sha256`` comes from the metadata message of the same publication.
    """
    sent = good_events(raw, NODES_TOPIC).filter("file_path IS NOT NULL AND event_time IS NOT NULL")
    sent = materialize(sent.select("file_path", "event_time", "id").distinct(), "publications")
    by_time = Window.partitionBy("file_path").orderBy("event_time")
    versions = sent.select("file_path", "event_time").distinct().withColumn("version", F.row_number().over(by_time))
    of_node = Window.partitionBy("file_path", "id").orderBy("version")
    seen = sent.join(versions, ["file_path", "event_time"]).select(
        "file_path", "event_time", "version",
        F.lag("version", 1, -1).over(of_node).alias("last_seen"), F.lead("version", 1, -1).over(of_node).alias("next_seen"),
    )
    changes = seen.groupBy("file_path", "event_time", "version").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("last_seen") != F.col("version") - 1).alias("added"),
        F.count_if(F.col("next_seen") != F.col("version") + 1).alias("ended"),
    )
    hashes = good_events(raw, METADATA_TOPIC).groupBy("file_path", "event_time").agg(
        F.max_by("sha256", F.struct("offset", "partition")).alias("sha256")
    )
    removed = F.lag("ended", 1, 0).over(by_time).alias("removed")
    return changes.select("file_path", "event_time", "version", "nodes", "added", removed).join(
        hashes, ["file_path", "event_time"], "left"
    )


def retained_messages(raw: DataFrame, config: DataFrame, at: str | None = None) -> DataFrame:
    """The messages that stay under each topic's retention, counted back from ``at``, by default from the newest message.

    A topic with a null ``retention_ms`` is compacted: the latest good message of each
    key stays, whatever its age. Topics without settings keep everything.
    """
    if at is None:
        now = F.lit(raw.agg(F.unix_micros(F.max("timestamp"))).first()[0]).cast("bigint")
    else:
        now = F.unix_micros(F.to_timestamp(F.lit(at)))
    limits = config.groupBy("topic").agg(F.max("retention_ms").alias("_limit"), F.lit(True).alias("_listed"))
    rows = raw.join(limits, "topic", "left")
    compacted = F.col("_listed").isNotNull() & F.col("_limit").isNull()
    oldest = F.timestamp_micros(now - F.col("_limit") * 1000)
    recent = rows.filter(F.col("_listed").isNull() | (F.col("timestamp") >= oldest)).select(*raw.columns)
    keyed = with_faults(rows.filter(compacted).select(*raw.columns)).filter("reason IS NULL").select(*raw.columns)
    return recent.unionByName(latest_by_arrival(keyed, ["topic", "key"]))


# ---- reference SQL (DuckDB, over the tables topic_log and topic_config) ----------------
GRAPH_CHANGE_HISTORY_SQL = f"""
WITH {LOG_CTE},
sent AS (
    SELECT DISTINCT {field('file_path')} AS file_path, {time_field('event_time')} AS event_time, {field('id')} AS id
    FROM objects WHERE {good('cpg-nodes', ('file_path',))} AND {time_field('event_time')} IS NOT NULL
),
versions AS (
    SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY event_time))::INTEGER AS version
    FROM (SELECT DISTINCT file_path, event_time FROM sent)
),
numbered AS (SELECT * FROM sent JOIN versions USING (file_path, event_time)),
came AS (
    SELECT n.file_path, n.version, count(*) AS nodes, count(*) FILTER (p.id IS NULL) AS added
    FROM numbered n LEFT JOIN numbered p ON p.file_path = n.file_path AND p.id = n.id AND p.version = n.version - 1
    GROUP BY ALL
),
went AS (
    SELECT p.file_path, p.version + 1 AS version, count(*) AS removed
    FROM numbered p LEFT JOIN numbered n ON p.file_path = n.file_path AND p.id = n.id AND p.version = n.version - 1
    WHERE n.id IS NULL GROUP BY ALL
),
hashes AS (
    SELECT {field('file_path')} AS file_path, {time_field('event_time')} AS event_time,
           arg_max_null({field('sha256')}, ("offset", "partition")) AS sha256
    FROM objects WHERE {good('cpg-metadata', ('file_path',))} GROUP BY 1, 2
)
SELECT v.file_path, v.event_time, v.version, nodes::BIGINT AS nodes, added::BIGINT AS added,
       coalesce(removed, 0)::BIGINT AS removed, sha256
FROM versions v JOIN came USING (file_path, version) LEFT JOIN went USING (file_path, version)
LEFT JOIN hashes h ON h.file_path = v.file_path AND h.event_time = v.event_time
"""

RETAINED_MESSAGES_SQL = f"""
WITH {LOG_CTE},
limits AS (SELECT topic, max(retention_ms) AS retention_ms, true AS listed FROM topic_config GROUP BY topic),
judged AS (
    SELECT *, key IS NOT NULL AND is_object AND {field('id')} IS NOT NULL
              AND (topic <> 'cpg-metadata' OR {field('file_path')} IS NOT NULL) AS ok
    FROM objects LEFT JOIN limits USING (topic)
),
placed AS (SELECT *, row_number() OVER (PARTITION BY topic, ok, key ORDER BY "offset" DESC, "partition" DESC) AS place FROM judged)
SELECT topic, "partition", "offset", "timestamp", key, value FROM placed
WHERE listed IS NULL OR (retention_ms IS NULL AND ok AND place = 1)
   OR "timestamp" >= (SELECT max("timestamp") FROM topic_log) - to_milliseconds(retention_ms)
"""
