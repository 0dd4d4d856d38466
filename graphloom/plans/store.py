"""Graph and metadata stores as keyed tables, and the reports over them.

A store is the set of good event rows reduced to one row per key, the latest
arrival winning (highest offset, then highest partition; never event time):

    nodes     keyed by id
    edges     keyed by id, visible only once both endpoints are stored nodes;
              until then an edge is *pending*, not lost
    metadata  keyed by file_path

The streaming ingest (``graphloom.streaming``) writes micro-batches and reads
them back through these same functions, so batch and stream give equal tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.sql_text import LOG_CTE as _LOG
from graphloom.functions.sql_text import field as _field
from graphloom.functions.sql_text import good as _good
from graphloom.functions.sql_text import int_field as _int
from graphloom.functions.sql_text import time_field as _time
from graphloom.plans.events import decode_topic, good_events, latest_by_arrival
from graphloom.schemas import EDGES_TOPIC, METADATA_TOPIC, NODES_TOPIC

NODE_COLUMNS = [
    "id", "type", "label", "file_path", "ast_path", "start_line", "start_column",
    "end_line", "end_column", "code", "properties", "schema_version", "event_time",
]
EDGE_COLUMNS = ["id", "source_id", "target_id", "type", "callee", "schema_version", "event_time"]
METADATA_COLUMNS = [
    "file_path", "id", "size_bytes", "sha256", "num_lines", "processed_at", "status",
    "schema_version", "event_time",
]


def _before(raw: DataFrame, cut: Column | None) -> DataFrame:
    return raw if cut is None else raw.filter(F.col("timestamp") < cut)


def node_store(raw: DataFrame, cut: Column | None = None, columns: list[str] = NODE_COLUMNS) -> DataFrame:
    """The node table: latest good row per id. ``columns`` (id included) spares a report the code and the like."""
    rows = good_events(_before(raw, cut), NODES_TOPIC).select(*columns, "offset", "partition")
    return latest_by_arrival(rows, "id").select(*columns)


def latest_edges(raw: DataFrame, cut: Column | None = None, columns: list[str] = EDGE_COLUMNS) -> DataFrame:
    """Latest good row per edge id, resolved or not."""
    rows = good_events(_before(raw, cut), EDGES_TOPIC).select(*columns, "offset", "partition")
    return latest_by_arrival(rows, "id").select(*columns)


def resolve(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Edges whose source and target are both node ids (two semi-joins).

    Node ids grow with the log, so they are merged in by shuffles, never sent whole to every task.
    """
    ids = node_ids.select(F.col("id").alias("_nid")).hint("merge")
    return edges.join(ids, edges["source_id"] == ids["_nid"], "left_semi").join(
        ids, edges["target_id"] == ids["_nid"], "left_semi"
    )


def edge_store(raw: DataFrame, nodes: DataFrame, columns: list[str] = EDGE_COLUMNS) -> DataFrame:
    """The edge table: latest good row per id whose endpoints are both in ``nodes``."""
    return resolve(latest_edges(raw, columns=columns), nodes.select("id"))


def metadata_store(raw: DataFrame, cut: Column | None = None) -> DataFrame:
    """The metadata table: latest good row per file_path."""
    rows = good_events(_before(raw, cut), METADATA_TOPIC).select(*METADATA_COLUMNS, "offset", "partition")
    return latest_by_arrival(rows, "file_path").select(*METADATA_COLUMNS)


# ---- endpoint checks over the log ------------------------------------------------
def logged_node_ids(raw: DataFrame, cut: Column | None = None) -> DataFrame:
    """Distinct ids of well-formed node messages (key not required)."""
    return (
        decode_topic(_before(raw, cut), NODES_TOPIC)
        .filter(~F.col("malformed"))
        .select("id")
        .distinct()
    )


def logged_edges(raw: DataFrame, cut: Column | None = None) -> DataFrame:
    """Latest well-formed, keyed row per edge id, with the first arrival time."""
    rows = decode_topic(_before(raw, cut), EDGES_TOPIC).filter(
        F.col("key").isNotNull() & ~F.col("malformed")
    )
    return latest_by_arrival(
        rows.select("id", "source_id", "target_id", "type", "offset", "partition"), "id"
    )


def endpoint_flags(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Edges with missing_source / missing_target flags (null endpoints are missing); joined as in ``resolve``."""
    src = node_ids.select(F.col("id").alias("source_id"), F.lit(True).alias("_s")).hint("merge")
    tgt = node_ids.select(F.col("id").alias("target_id"), F.lit(True).alias("_t")).hint("merge")
    return (
        edges.join(src, "source_id", "left")
        .join(tgt, "target_id", "left")
        .withColumn("missing_source", F.col("_s").isNull())
        .withColumn("missing_target", F.col("_t").isNull())
        .drop("_s", "_t")
    )


def resolved_edges(raw: DataFrame) -> DataFrame:
    """Latest version of each edge whose source and target nodes both exist."""
    edges = logged_edges(raw).select("id", "source_id", "target_id", "type")
    return resolve(edges, logged_node_ids(raw))


def dangling_edges(raw: DataFrame) -> DataFrame:
    """Edges with a missing endpoint, each listed once, with which end is missing."""
    edges = logged_edges(raw).select("id", "source_id", "target_id", "type")
    flagged = endpoint_flags(edges, logged_node_ids(raw))
    return flagged.filter(F.col("missing_source") | F.col("missing_target")).select(
        "id", "source_id", "target_id", "type", "missing_source", "missing_target"
    )


def pending_edges(raw: DataFrame, cut: Column) -> DataFrame:
    """Edges received before ``cut`` whose endpoints had not arrived by then."""
    before = _before(raw, cut)
    rows = decode_topic(before, EDGES_TOPIC).filter(F.col("key").isNotNull() & ~F.col("malformed"))
    edges = rows.groupBy("id").agg(
        F.max_by(F.struct("source_id", "target_id", "type"), F.struct("offset", "partition")).alias("_r"),
        F.min("timestamp").alias("first_seen"),
    ).select("id", "_r.*", "first_seen")
    flagged = endpoint_flags(edges, logged_node_ids(raw, cut))
    return flagged.filter(F.col("missing_source") | F.col("missing_target")).select(
        "id", "source_id", "target_id", "type", "first_seen"
    )


# ---- reports over the stores -----------------------------------------------------
def edge_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("type").agg(F.count(F.lit(1)).alias("edges")).orderBy(F.desc("edges"), "type")


def nodes_per_file(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("file_path").agg(F.count(F.lit(1)).alias("nodes")).orderBy(
        F.desc("nodes"), "file_path"
    )


def top_node_types(nodes: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent node types (ties by type), ranked from 1.

    The aggregate is small (one row per type); ``limit`` after ``orderBy`` plans as
    a top-k (TakeOrderedAndProject), never a full sort.
    """
    counts = nodes.groupBy("type").agg(F.count(F.lit(1)).alias("nodes"))
    top = counts.orderBy(F.desc("nodes"), "type").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("nodes"), "type")).alias("rank"),
        "type", "nodes",
    )


def metadata_count(metadata: DataFrame) -> DataFrame:
    return metadata.agg(F.count(F.lit(1)).alias("documents"))


def graph_node_view(nodes: DataFrame) -> DataFrame:
    """The graph store's narrow projection: ten merged attributes plus id."""
    return nodes.select(
        "id", "type", "label", "file_path", "start_line", "start_column", "end_line",
        "end_column", "code", "schema_version", "event_time",
    )


def graph_store_report(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of store totals, from one aggregation over per-id node counts and edge types."""
    node_ids = nodes.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    rows = (
        node_ids.select(F.lit("id").alias("kind"), F.col("n"), F.lit(None).cast("string").alias("value"))
        .unionByName(nodes.select(F.lit("file").alias("kind"), F.lit(1).cast("bigint").alias("n"), F.col("file_path").alias("value")).distinct())
        .unionByName(edges.select(F.lit("edge").alias("kind"), F.lit(1).cast("bigint").alias("n"), F.col("type").alias("value")))
    )
    k, v = F.col("kind"), F.col("value")
    return rows.agg(
        F.sum(F.when(k == "id", F.col("n")).otherwise(0)).cast("bigint").alias("nodes"),
        F.count_if(k == "edge").alias("edges"),
        F.count_if((k == "edge") & (v == "AST")).alias("ast"),
        F.count_if((k == "edge") & (v == "CFG")).alias("cfg"),
        F.count_if((k == "edge") & (v == "DFG")).alias("dfg"),
        F.count_if((k == "edge") & (v == "CALL")).alias("call"),
        F.count_if((k == "file") & v.isNotNull()).alias("files"),
        F.count_if((k == "id") & (F.col("n") > 1)).alias("duplicate_node_ids"),
    )


def stale_nodes(nodes: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored nodes that their file's latest publication did not send again (left behind by edits).

    A node is current if any of its messages has an event time at or after that
    publication's; a message without one counts by the time it reached the log.
    """
    runs = good_events(raw, METADATA_TOPIC).groupBy("file_path").agg(F.max("event_time").alias("latest_run"))
    runs = runs.filter(F.col("latest_run").isNotNull())
    sent = good_events(raw, NODES_TOPIC).select("id", "file_path", F.coalesce("event_time", "timestamp").alias("at"))
    current = sent.join(runs, "file_path").filter(F.col("at") >= F.col("latest_run")).select("id")
    stored = nodes.select("id", "file_path", "ast_path", "event_time").join(runs, "file_path")
    return stored.join(current, "id", "left_anti").select("id", "file_path", "ast_path", "event_time", "latest_run")


def replace_by_file(nodes: DataFrame, edges: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opt-in replace-by-file: drop stale nodes, and edges touching a dropped node."""
    stale = stale_nodes(nodes, raw).select("id")
    kept = nodes.join(stale, "id", "left_anti")
    return kept, resolve(edges, kept.select("id"))


def file_graph_state(nodes: DataFrame, edges: DataFrame, files: DataFrame) -> DataFrame:
    """Per requested file: stored nodes, and stored edges leaving those nodes."""
    wanted = files.select("file_path").distinct()
    file_nodes = nodes.select("id", "file_path").join(wanted, "file_path", "left_semi")
    node_counts = file_nodes.groupBy("file_path").agg(F.count(F.lit(1)).alias("nodes"))
    edge_counts = (
        edges.select(F.col("source_id").alias("id"))
        .join(file_nodes, "id")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    zero = F.lit(0).cast("bigint")
    return wanted.join(node_counts, "file_path", "left").join(edge_counts, "file_path", "left").select(
        "file_path",
        F.coalesce(F.col("nodes"), zero).alias("nodes"),
        F.coalesce(F.col("edges"), zero).alias("edges"),
    )


def latest_file_state(metadata: DataFrame, files: DataFrame) -> DataFrame:
    """Per requested file: stored metadata documents (0 or 1), newest hash and time."""
    wanted = files.select("file_path").distinct()
    stored = metadata.select("file_path", "sha256", "processed_at", F.lit(1).cast("bigint").alias("documents"))
    return wanted.join(stored, "file_path", "left").select(
        "file_path", F.coalesce("documents", F.lit(0).cast("bigint")).alias("documents"), "sha256", "processed_at"
    )


# ---- reference SQL (DuckDB, over the tables topic_log and replay_requests) -------------
STORES_SQL = f"""{_LOG},
node_rows AS (
    SELECT {_field('id')} AS id, {_field('type')} AS type, {_field('label')} AS label,
           {_field('file_path')} AS file_path, {_field('ast_path')} AS ast_path,
           {_int('start_line')} AS start_line, {_int('start_column')} AS start_column,
           {_int('end_line')} AS end_line, {_int('end_column')} AS end_column, {_field('code')} AS code,
           CASE WHEN json_type(js, '$.properties') = 'OBJECT'
                THEN json_transform(json_extract(js, '$.properties'), '"MAP(VARCHAR, VARCHAR)"') END AS properties,
           {_field('schema_version')} AS schema_version, {_time('event_time')} AS event_time,
           "offset", "partition"
    FROM objects WHERE {_good('cpg-nodes')}
),
nodes AS (
    SELECT id, arg_max_null(COLUMNS(* EXCLUDE (id, "offset", "partition")), ("offset", "partition"))
    FROM node_rows GROUP BY id
),
edge_rows AS (
    SELECT {_field('id')} AS id, {_field('source_id')} AS source_id, {_field('target_id')} AS target_id,
           {_field('type')} AS type, {_field('properties.callee')} AS callee,
           {_field('schema_version')} AS schema_version, {_time('event_time')} AS event_time,
           "offset", "partition"
    FROM objects WHERE {_good('cpg-edges')}
),
latest_edges AS (
    SELECT id, arg_max_null(COLUMNS(* EXCLUDE (id, "offset", "partition")), ("offset", "partition"))
    FROM edge_rows GROUP BY id
),
edges AS (
    SELECT * FROM latest_edges
    WHERE source_id IN (SELECT id FROM nodes) AND target_id IN (SELECT id FROM nodes)
),
meta_rows AS (
    SELECT {_field('file_path')} AS file_path, {_field('id')} AS id, {_int('size_bytes', 64)} AS size_bytes,
           {_field('sha256')} AS sha256, {_int('num_lines')} AS num_lines,
           {_time('processed_at')} AS processed_at, {_field('status')} AS status,
           {_field('schema_version')} AS schema_version, {_time('event_time')} AS event_time,
           "offset", "partition"
    FROM objects WHERE {_good('cpg-metadata', ('file_path',))}
),
metadata AS (
    SELECT file_path, arg_max_null(COLUMNS(* EXCLUDE (file_path, "offset", "partition")), ("offset", "partition"))
    FROM meta_rows GROUP BY file_path
)"""

NODES_PER_FILE_SQL = f"""
WITH {STORES_SQL}
SELECT file_path, count(*)::BIGINT AS nodes FROM nodes GROUP BY file_path ORDER BY nodes DESC, file_path
"""

EDGE_TYPE_COUNTS_SQL = f"""
WITH {STORES_SQL}
SELECT type, count(*)::BIGINT AS edges FROM edges GROUP BY type ORDER BY edges DESC, type
"""

TOP_NODE_TYPES_SQL = f"""
WITH {STORES_SQL},
counts AS (SELECT type, count(*)::BIGINT AS nodes FROM nodes GROUP BY type)
SELECT (row_number() OVER (ORDER BY nodes DESC, type))::INTEGER AS rank, type, nodes
FROM counts ORDER BY nodes DESC, type LIMIT 10
"""

METADATA_COUNT_SQL = f"""
WITH {STORES_SQL}
SELECT count(*)::BIGINT AS documents FROM metadata
"""

GRAPH_NODE_VIEW_SQL = f"""
WITH {STORES_SQL}
SELECT id, type, label, file_path, start_line, start_column, end_line, end_column, code, schema_version, event_time
FROM nodes
"""

GRAPH_STORE_REPORT_SQL = f"""
WITH {STORES_SQL}
SELECT (SELECT count(*) FROM nodes)::BIGINT AS nodes,
       (SELECT count(*) FROM edges)::BIGINT AS edges,
       (SELECT count(*) FROM edges WHERE type = 'AST')::BIGINT AS ast,
       (SELECT count(*) FROM edges WHERE type = 'CFG')::BIGINT AS cfg,
       (SELECT count(*) FROM edges WHERE type = 'DFG')::BIGINT AS dfg,
       (SELECT count(*) FROM edges WHERE type = 'CALL')::BIGINT AS call,
       (SELECT count(DISTINCT file_path) FROM nodes)::BIGINT AS files,
       (SELECT count(*) FROM (SELECT id FROM nodes GROUP BY id HAVING count(*) > 1))::BIGINT AS duplicate_node_ids
"""

FILE_GRAPH_STATE_SQL = f"""
WITH {STORES_SQL},
wanted AS (SELECT DISTINCT file_path FROM replay_requests)
SELECT w.file_path,
       (SELECT count(*) FROM nodes n WHERE n.file_path = w.file_path)::BIGINT AS nodes,
       (SELECT count(*) FROM edges e JOIN nodes n ON e.source_id = n.id WHERE n.file_path = w.file_path)::BIGINT AS edges
FROM wanted w
"""

LATEST_FILE_STATE_SQL = f"""
WITH {STORES_SQL},
wanted AS (SELECT DISTINCT file_path FROM replay_requests)
SELECT w.file_path, count(m.file_path)::BIGINT AS documents, any_value(m.sha256) AS sha256,
       any_value(m.processed_at) AS processed_at
FROM wanted w LEFT JOIN metadata m USING (file_path) GROUP BY w.file_path
"""

STALE_NODES_SQL = f"""
WITH {STORES_SQL},
runs AS (SELECT {_field('file_path')} AS file_path, max({_time('event_time')}) AS latest_run
         FROM objects WHERE {_good('cpg-metadata')} GROUP BY 1),
sent AS (SELECT {_field('id')} AS id, {_field('file_path')} AS file_path,
                coalesce({_time('event_time')}, "timestamp") AS at FROM objects WHERE {_good('cpg-nodes')})
SELECT n.id, n.file_path, n.ast_path, n.event_time, r.latest_run
FROM nodes n JOIN runs r USING (file_path)
WHERE r.latest_run IS NOT NULL
  AND n.id NOT IN (SELECT s.id FROM sent s JOIN runs USING (file_path) WHERE s.at >= latest_run)
"""

_LOGGED = f"""{_LOG},
node_ids AS (SELECT DISTINCT {_field('id')} AS id FROM objects WHERE topic = 'cpg-nodes' AND is_object AND {_field('id')} IS NOT NULL),
logged_edges AS (
    SELECT {_field('id')} AS id,
           arg_max_null({{'source_id': {_field('source_id')}, 'target_id': {_field('target_id')}, 'type': {_field('type')}}}, ("offset", "partition")) AS r
    FROM objects WHERE {_good('cpg-edges')} GROUP BY 1
)"""

RESOLVED_EDGES_SQL = f"""
WITH {_LOGGED}
SELECT id, r.source_id, r.target_id, r.type FROM logged_edges
WHERE r.source_id IN (SELECT id FROM node_ids) AND r.target_id IN (SELECT id FROM node_ids)
"""

DANGLING_EDGES_SQL = f"""
WITH {_LOGGED},
flagged AS (
    SELECT id, r.source_id, r.target_id, r.type,
           coalesce(r.source_id NOT IN (SELECT id FROM node_ids), true) AS missing_source,
           coalesce(r.target_id NOT IN (SELECT id FROM node_ids), true) AS missing_target
    FROM logged_edges
)
SELECT * FROM flagged WHERE missing_source OR missing_target
"""

DUPLICATE_NODE_IDS_SQL = f"""
WITH {STORES_SQL},
per_id AS (
    SELECT {_field('id')} AS id, count(*) AS n FROM objects
    WHERE topic = 'cpg-nodes' AND is_object AND {_field('id')} IS NOT NULL GROUP BY 1
)
SELECT count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_ids, sum(n - 1)::BIGINT AS surplus_rows,
       (SELECT count(*) FROM (SELECT id FROM nodes GROUP BY id HAVING count(*) > 1))::BIGINT AS stored_duplicates
FROM per_id
"""

PENDING_EDGES_AT_NOW_SQL = f"""
WITH {_LOG},
before AS (SELECT * FROM objects WHERE "timestamp" < current_timestamp),
node_ids AS (SELECT DISTINCT {_field('id')} AS id FROM before WHERE topic = 'cpg-nodes' AND is_object AND {_field('id')} IS NOT NULL),
received AS (
    SELECT {_field('id')} AS id,
           arg_max_null({{'source_id': {_field('source_id')}, 'target_id': {_field('target_id')}, 'type': {_field('type')}}}, ("offset", "partition")) AS r,
           min("timestamp") AS first_seen
    FROM before WHERE {_good('cpg-edges')} GROUP BY 1
)
SELECT id, r.source_id, r.target_id, r.type, first_seen FROM received
WHERE coalesce(r.source_id NOT IN (SELECT id FROM node_ids), true)
   OR coalesce(r.target_id NOT IN (SELECT id FROM node_ids), true)
"""

INGEST_GRAPH_NODES_SQL = f"""
WITH {STORES_SQL}
SELECT id, type, label, file_path, ast_path, start_line, start_column, end_line, end_column, code,
       properties, schema_version, event_time
FROM nodes
"""

INGEST_GRAPH_EDGES_SQL = f"""
WITH {STORES_SQL}
SELECT id, source_id, target_id, type, callee, schema_version, event_time FROM edges
"""

INGEST_METADATA_SQL = f"""
WITH {STORES_SQL}
SELECT file_path, id, size_bytes, sha256, num_lines, processed_at, status, schema_version, event_time
FROM metadata
"""
