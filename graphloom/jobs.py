"""Runnable jobs: one function per report or pipeline step, taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as Parquet:

    source_files     the packed corpus (relative_path, content)
    topic_log        the event log in Kafka source columns
    replay_requests  files an operator asked to re-extract
    topic_config     topic names and partition counts

Jobs that write (manifests, topic folders, stores, stream checkpoints) write below
the shared folder of ``spark.checkpoint.dir``, one fresh folder per run, and
return the result read back. Two session settings make runs reproducible:

    spark.graphloom.runTime         the run time T stamped on extracted records
                                    (ISO-8601; default: the query's start time)
    spark.graphloom.schemaVersion   the envelope version (default 1.0.0)
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.ids import error_id, file_id
from graphloom.functions.sql_text import CORPUS_CTE, uuid5_sql
from graphloom.functions.text import lf_line_count, splitlines_count
from graphloom.plans import discovery, events, history, impact, inspection, layers, lineage, reconcile, replay, store
from graphloom.plans.graph import Graph, run_totals
from graphloom.plans.graph import callee_counts as count_callees
from graphloom.plans.publish import (
    DEFAULT_SCHEMA_VERSION, graph_messages, log_ends, publication_report, publish_to_folder, write_kafka,
)
from graphloom.schemas import EDGES_TOPIC, ERRORS_TOPIC, METADATA_TOPIC, NODES_TOPIC
from graphloom.session import materialize, scratch_path
from graphloom.sources import sinks
from graphloom.sources.corpus import normalize_corpus_paths as _normalize, normalized_path, read_corpus
from graphloom.sources.topics import read_kafka, read_topic_log as _read_log, stream_topic_log
from graphloom.streaming import ingest

log = logging.getLogger(__name__)


def _report(line: str) -> None:
    """Show a short run report on the console and in the log."""
    print(line)
    log.info(line)

KAFKA_SERVERS_KEY = "spark.graphloom.kafkaServers"
RUN_TIME_KEY = "spark.graphloom.runTime"
# Log files read per micro-batch by the ingest jobs, which bounds the size of one batch.
MAX_FILES_PER_TRIGGER = 64
SCHEMA_VERSION_KEY = "spark.graphloom.schemaVersion"


# ---- inputs ------------------------------------------------------------------------
def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus table of a tables folder."""
    return read_corpus(spark, _table(tables_dir, "source_files"))


def topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log of a tables folder, in Kafka source columns."""
    return _read_log(spark, _table(tables_dir, "topic_log"))


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay requests of a tables folder."""
    return spark.read.parquet(_table(tables_dir, "replay_requests"))


def topic_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic settings of a tables folder."""
    return spark.read.parquet(_table(tables_dir, "topic_config"))


def run_time(spark: SparkSession) -> str | None:
    """The run time T set for this session, or None for the query start time."""
    return spark.conf.get(RUN_TIME_KEY, None)


def schema_version(spark: SparkSession) -> str:
    """The envelope schema version set for this session."""
    return spark.conf.get(SCHEMA_VERSION_KEY, DEFAULT_SCHEMA_VERSION)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-column manifest of the corpus."""
    return discovery.build_manifest(corpus(spark, tables_dir))


def graph(spark: SparkSession, tables_dir: str, persist: bool = True, with_code: bool = True, limit: int = 0, files=None) -> Graph:
    """The extracted graph of the selected files (syntax table written once unless persist=False)."""
    return Graph.extract(corpus(spark, tables_dir), limit=limit, files=files, with_code=with_code, at=run_time(spark), persist=persist)


# ---- discovery -----------------------------------------------------------------------
def normalize_corpus_paths(spark, tables_dir):
    """Python files of the corpus with '/'-separated paths; nothing dropped."""
    return _normalize(corpus(spark, tables_dir))


def flag_generated_files(spark, tables_dir):
    """Generated-file flags by path part and by header marker."""
    return discovery.flag_generated(corpus(spark, tables_dir))


def discover_corpus(spark, tables_dir):
    """Inventory and classify every file; write the manifest CSV; log files per category."""
    m = manifest(spark, tables_dir)
    path = scratch_path(spark, "manifest")
    sinks.write_manifest(m, path)
    written = sinks.read_manifest(spark, path)
    for row in discovery.category_counts(written).collect():
        _report(f"category {row['category']}: {row['files']} files")
    return written


def manifest_csv_roundtrip(spark, tables_dir):
    """The manifest written as CSV with a header and read back with its declared schema."""
    path = scratch_path(spark, "manifest")
    sinks.write_manifest(manifest(spark, tables_dir), path)
    return sinks.read_manifest(spark, path)


def select_source_files(spark, tables_dir, limit=0, files=None):
    """Paths chosen for extraction: every 'source' file, the first ``limit`` of them, or the named files."""
    return discovery.select_sources(manifest(spark, tables_dir), limit, files)


def category_counts(spark, tables_dir):
    """Files per category, all four listed, plus a total."""
    return discovery.category_counts(manifest(spark, tables_dir))


def category_summary(spark, tables_dir):
    """Files, bytes, lines and mean lines per category, most files first."""
    return discovery.category_summary(manifest(spark, tables_dir))


def exclusion_summary(spark, tables_dir):
    """One row: files excluded from extraction by reason, and those that remain."""
    return discovery.exclusion_summary(manifest(spark, tables_dir))


def file_stable_ids(spark, tables_dir):
    """File and error ids of every corpus file (they depend only on the path)."""
    p = normalized_path(F.col("relative_path"))
    return corpus(spark, tables_dir).select(
        p.alias("file_path"), file_id(p).alias("file_id"), error_id(p).alias("error_id")
    )


def line_count_mismatch(spark, tables_dir):
    """Files whose LF line count differs from the splitlines() line count."""
    t = discovery.with_text(corpus(spark, tables_dir)).filter(F.col("content").isNotNull())
    return t.select(
        "relative_path",
        lf_line_count(F.col("text")).alias("manifest_lines"),
        splitlines_count(F.col("text")).alias("metadata_lines"),
    ).filter(F.col("manifest_lines") != F.col("metadata_lines"))


# ---- extraction ------------------------------------------------------------------------
def extract_syntax_nodes(spark, tables_dir):
    """Every syntax node of every parseable source file."""
    return graph(spark, tables_dir, persist=False).nodes()


def ast_edges(spark, tables_dir):
    """Parent-to-child syntax edges of every extracted file."""
    return graph(spark, tables_dir, persist=False, with_code=False).ast_edges()


def cfg_edges(spark, tables_dir):
    """Traversal-order flow edges between consecutive statement and expression nodes."""
    return graph(spark, tables_dir, persist=False, with_code=False).cfg_edges()


def variable_definitions(spark, tables_dir):
    """Names bound by Assign and AnnAssign statements, with the defining statement."""
    return graph(spark, tables_dir, persist=False, with_code=False).variable_definitions()


def dfg_edges(spark, tables_dir):
    """Edges from the latest earlier definition of a name to each read of it in the file."""
    return graph(spark, tables_dir, persist=False, with_code=False).dfg_edges()


def call_edges(spark, tables_dir):
    """Edges from the innermost enclosing function to each call inside it."""
    return graph(spark, tables_dir, persist=False, with_code=False).call_edges()


def callee_counts(spark, tables_dir):
    """Most-called names of the corpus: call sites, calling functions and files per name."""
    return count_callees(graph(spark, tables_dir, persist=False, with_code=False).call_edges())


def parse_errors(spark, tables_dir):
    """One error record per selected file that cannot be read or parsed."""
    return graph(spark, tables_dir, persist=False, with_code=False).errors().select(
        "id", "file_path", "error_type", "error_message"
    )


def file_metadata_events(spark, tables_dir):
    """One metadata record per extracted file: id, size, hash, lines, status, run time."""
    return graph(spark, tables_dir, persist=False, with_code=False).metadata()


def file_parse_stats(spark, tables_dir):
    """Per-file counts; also written as CSV with a header."""
    stats = materialize(graph(spark, tables_dir, persist=False, with_code=False).parse_stats(), "parse-stats")
    path = scratch_path(spark, "parse-stats")
    sinks.write_csv(stats, path, ["file_path"])
    return stats


def run_summary(spark, tables_dir):
    """One row: files selected, parsed and failed; nodes and edges emitted."""
    return graph(spark, tables_dir, persist=False, with_code=False).run_summary()


def corpus_edge_kinds(spark, tables_dir):
    """Edges of each kind in the corpus, from classification through extraction."""
    return graph(spark, tables_dir, persist=False, with_code=False).edge_kind_counts()


def validate_graph(spark, tables_dir):
    """Per extracted file: surplus node and edge rows, dangling edges, and a verdict."""
    return graph(spark, tables_dir, with_code=False).validate()


def change_impact(spark, tables_dir):
    """Per function: how many functions call it, directly or through others, and from how many files."""
    return impact.change_impact(graph(spark, tables_dir, with_code=False))


def function_metrics(spark, tables_dir):
    """Per function: lines, cyclomatic complexity and calls, to find those that are hardest to change."""
    return inspection.function_metrics(graph(spark, tables_dir, persist=False, with_code=False))


def trace_data_flows(spark, tables_dir, sources=None, sinks=None):
    """Calls that receive a value from other calls, however many assignments lie between."""
    return inspection.trace_data_flows(graph(spark, tables_dir, with_code=False), sources, sinks)


def duplicate_functions(spark, tables_dir):
    """Functions that were copied within the corpus, also with other names, in groups."""
    found = Graph.extract(corpus(spark, tables_dir), with_code=False, with_copies=True)
    return found.duplicate_functions()


def import_layers(spark, tables_dir):
    """Per file: how many files it imports, its layer in the order of imports, and the size of its import cycle."""
    return layers.import_layers(corpus(spark, tables_dir))


def dry_run_extraction(spark, tables_dir, limit=0, files=None):
    """Parse every selected file (see ``select_source_files``) without publishing; log the run totals."""
    outcome = materialize(graph(spark, tables_dir, persist=False, with_code=False, limit=limit, files=files).dry_run(), "dry-run")
    totals = run_totals(outcome).first()
    _report(
        f"dry run: {totals['files']} files, {totals['parsed']} parsed, {totals['failed']} failed, "
        f"{totals['nodes']} nodes, {totals['edges']} edges"
    )
    return outcome


def _published(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "topic", F.col("key").cast("string").alias("key"), "file_path", F.col("value").cast("string").alias("value")
    )


def publish_graph_events(spark, tables_dir, limit=0, files=None):
    """Extract and publish every selected file (see ``select_source_files``) to a topic folder; return the messages."""
    g = graph(spark, tables_dir, limit=limit, files=files)
    path = scratch_path(spark, "topics")
    publish_to_folder(graph_messages(g, schema_version(spark)), path, topic_config(spark, tables_dir), run_time(spark))
    return _published(spark, path)


def publish_to_topics(spark, tables_dir, limit=0, files=None):
    """Publish every selected file onto the existing log; end offsets per topic confirm that all messages arrived.

    With the setting spark.graphloom.kafkaServers the messages go to that broker,
    else to a topic folder that continues the log.
    """
    messages = graph_messages(graph(spark, tables_dir, limit=limit, files=files), schema_version(spark)).drop("file_path")
    servers = spark.conf.get(KAFKA_SERVERS_KEY, None)
    if servers:
        log_now = lambda: read_kafka(spark, servers, ingest.TOPICS)
        before = materialize(log_ends(log_now()).withColumn("offset", F.col("end") - 1), "ends")
        write_kafka(messages, servers)
        return publication_report(before, log_now(), messages)
    old, path = topic_log(spark, tables_dir), scratch_path(spark, "topics")
    publish_to_folder(messages, path, topic_config(spark, tables_dir), run_time(spark), old)
    _report(f"published to {path}")
    sent = _read_log(spark, path)
    return publication_report(old, old.unionByName(sent), sent)


def replay_changed_files(spark, tables_dir):
    """Re-extract and re-publish exactly the requested files that exist in the corpus."""
    c = corpus(spark, tables_dir)
    files = replay.requested_files(replay_requests(spark, tables_dir), c)
    g = Graph.extract(c, files=files, at=run_time(spark))
    path = scratch_path(spark, "topics")
    publish_to_folder(graph_messages(g, schema_version(spark)), path, topic_config(spark, tables_dir), run_time(spark))
    return _published(spark, path)


# ---- the event log -----------------------------------------------------------------------
def read_topic_log(spark, tables_dir):
    """Every log row with key and value as text."""
    return events.read_log_text(topic_log(spark, tables_dir))


def _decode(spark, tables_dir, topic):
    return events.decode_topic(topic_log(spark, tables_dir), topic).select(*events.decoded_columns(topic))


def decode_node_events(spark, tables_dir):
    """Typed node events, one per message, malformed ones flagged."""
    return _decode(spark, tables_dir, NODES_TOPIC)


def decode_edge_events(spark, tables_dir):
    """Typed edge events, one per message, malformed ones flagged."""
    return _decode(spark, tables_dir, EDGES_TOPIC)


def decode_metadata_events(spark, tables_dir):
    """Typed metadata events with 64-bit sizes, malformed ones flagged."""
    return _decode(spark, tables_dir, METADATA_TOPIC)


def decode_error_events(spark, tables_dir):
    """Typed error events, one per message."""
    return _decode(spark, tables_dir, ERRORS_TOPIC)


def decode_event_stream(spark, tables_dir):
    """The metadata topic read as a stream and decoded like the batch read."""
    stream = stream_topic_log(spark, _table(tables_dir, "topic_log"), [METADATA_TOPIC])
    decoded = events.decode_topic(stream, METADATA_TOPIC).select(*events.decoded_columns(METADATA_TOPIC))
    out, ckpt = scratch_path(spark, "decoded-metadata"), scratch_path(spark, "decoded-metadata-ckpt")
    q = decoded.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out)
    q.awaitTermination()
    return spark.read.schema(decoded.schema).parquet(out)


def event_contract_violations(spark, tables_dir):
    """Every JSON-object message missing schema_version or event_time."""
    return events.contract_violations(topic_log(spark, tables_dir))


def quarantine_bad_events(spark, tables_dir):
    """Bad messages of every topic, split off by a stream into a dead-letter table."""
    stream = stream_topic_log(spark, _table(tables_dir, "topic_log"))
    out, ckpt = scratch_path(spark, "dead-letters"), scratch_path(spark, "dead-letters-ckpt")
    q = ingest.start_dead_letters(stream, out, ckpt)
    q.awaitTermination()
    return ingest.read_dead_letters(spark, out)


def topic_offsets(spark, tables_dir):
    """Per configured topic: summed first and end offsets and their span."""
    return events.topic_offsets(topic_log(spark, tables_dir), topic_config(spark, tables_dir))


def verify_topics(spark, tables_dir):
    """Offsets and envelope check per topic; offsets exported as CSV, first messages logged."""
    raw = topic_log(spark, tables_dir)
    report = events.verify_topics(raw, topic_config(spark, tables_dir))
    sinks.write_csv(
        events.topic_offsets(raw, topic_config(spark, tables_dir)), scratch_path(spark, "offsets"), ["topic"]
    )
    for row in events.first_message_per_topic(raw).collect():
        _report(f"first message of {row['topic']}: {row['value_text'] or ''}")
    return report


def first_message_per_topic(spark, tables_dir):
    """The first message of each topic."""
    return events.first_message_per_topic(topic_log(spark, tables_dir))


def duplicate_message_counts(spark, tables_dir):
    """Per topic: messages, distinct keys, surplus and exact producer retries."""
    return events.duplicate_message_counts(topic_log(spark, tables_dir))


def error_type_counts(spark, tables_dir):
    """Failed files per error type, each file at its latest error."""
    return events.error_type_counts(topic_log(spark, tables_dir))


def file_version_history(spark, tables_dir):
    """Per file: metadata publications, distinct hashes, first and last processing time."""
    return events.file_version_history(topic_log(spark, tables_dir))


def graph_change_history(spark, tables_dir):
    """Per publication of a file: its nodes, and those added and removed since the one before."""
    return history.graph_change_history(topic_log(spark, tables_dir))


def node_lineage(spark, tables_dir):
    """Per publication of a file after its first: nodes found again, added and removed; writes the lineage of each node."""
    return lineage.node_lineage(topic_log(spark, tables_dir)).publications


def moved_files(spark, tables_dir):
    """Per file that left the corpus: the new file that is most like it, if it is at least half alike."""
    files, g = corpus(spark, tables_dir), graph(spark, tables_dir, with_code=False)
    paths = files.select(normalized_path(F.col("relative_path")).alias("file_path"))
    stored = _written_nodes(spark, tables_dir, "file_path", "ast_path", "event_time")
    left_behind = store.stale_nodes(stored, topic_log(spark, tables_dir)).select("id")
    gone = stored.filter("file_path IS NOT NULL").join(paths, "file_path", "left_anti").join(left_behind, "id", "left_anti")
    return lineage.moved_files(gone, g.node_rows.join(stored.select("file_path").distinct(), "file_path", "left_anti"))


def apply_topic_retention(spark, tables_dir):
    """Write the log trimmed by each topic's retention setting; return the messages that stay.

    Retention counts back from the session's run time, or from the newest message without one.
    """
    kept = history.retained_messages(topic_log(spark, tables_dir), topic_config(spark, tables_dir), run_time(spark))
    return materialize(kept, "trimmed-log").select("topic", "partition", "offset", "timestamp", "key", "value")


# ---- streaming ingest --------------------------------------------------------------------
def _ingest(spark, tables_dir, topics: list[str]) -> str:
    """Run the ingest over the log once, for the given topics; returns the service's folder."""
    folder = scratch_path(spark, "stores")
    ingest.run_ingest(stream_topic_log(spark, _table(tables_dir, "topic_log"), topics, MAX_FILES_PER_TRIGGER), folder)
    return folder


def ingest_graph_nodes(spark, tables_dir):
    """Stream the node topic into the node store and return its table."""
    return ingest.read_store(spark, _ingest(spark, tables_dir, [NODES_TOPIC]), "nodes")


def ingest_graph_edges(spark, tables_dir):
    """Stream nodes and edges into their stores and return the resolved edge table."""
    return ingest.read_store(spark, _ingest(spark, tables_dir, [NODES_TOPIC, EDGES_TOPIC]), "edges")


def ingest_metadata(spark, tables_dir):
    """Stream the metadata topic into the metadata store and return its table."""
    return ingest.read_store(spark, _ingest(spark, tables_dir, [METADATA_TOPIC]), "metadata")


def resume_metadata_ingest(spark, tables_dir):
    """Stop and restart the metadata ingest on one checkpoint; the table is unchanged by it."""
    folder, path = scratch_path(spark, "stores"), _table(tables_dir, "topic_log")
    for _ in range(2):
        ingest.run_ingest(stream_topic_log(spark, path, [METADATA_TOPIC], 1), folder)
    return ingest.read_store(spark, folder, "metadata")


def ingest_progress(spark, tables_dir):
    """Per micro-batch of the metadata ingest: records, quarantined, highest offset, advance."""
    return ingest.read_progress(spark, _ingest(spark, tables_dir, [METADATA_TOPIC]), METADATA_TOPIC)


def continuous_ingest(spark, tables_dir):
    """Stream all topics into the four stores; per topic, the records read, quarantined, stored and pending."""
    return ingest.ingest_report(spark, _ingest(spark, tables_dir, ingest.TOPICS))


# ---- store reports (stores built from the whole log) -------------------------------------
LINK_COLUMNS = ["id", "source_id", "target_id", "type"]


def _nodes(spark, tables_dir, columns=store.NODE_COLUMNS):
    return store.node_store(topic_log(spark, tables_dir), columns=columns)


def _written_nodes(spark, tables_dir, *columns: str) -> DataFrame:
    """The given columns of the node store, written once for reports that use it several times."""
    return materialize(_nodes(spark, tables_dir, ["id", *columns]), "stored-nodes")


def _metadata(spark, tables_dir):
    return store.metadata_store(topic_log(spark, tables_dir))


def edge_type_counts(spark, tables_dir):
    """Stored edges per kind, most first."""
    nodes = _written_nodes(spark, tables_dir)
    return store.edge_type_counts(store.edge_store(topic_log(spark, tables_dir), nodes, LINK_COLUMNS))


def nodes_per_file(spark, tables_dir):
    """Stored nodes per file, most first."""
    return store.nodes_per_file(_nodes(spark, tables_dir, ["id", "file_path"]))


def top_node_types(spark, tables_dir):
    """The ten most frequent stored node types."""
    return store.top_node_types(_nodes(spark, tables_dir, ["id", "type"]), 10)


def metadata_count(spark, tables_dir):
    """Number of stored file metadata documents."""
    return store.metadata_count(_metadata(spark, tables_dir))


def graph_node_view(spark, tables_dir):
    """The node store without syntax path and properties."""
    return store.graph_node_view(_nodes(spark, tables_dir))


def graph_store_report(spark, tables_dir):
    """One row of store totals: nodes, edges, edges per kind, files, repeated ids."""
    nodes = _written_nodes(spark, tables_dir, "file_path")
    return store.graph_store_report(nodes, store.edge_store(topic_log(spark, tables_dir), nodes, LINK_COLUMNS))


def duplicate_node_ids(spark, tables_dir):
    """Node ids repeated in the log, surplus node messages, and ids repeated in the store."""
    raw = topic_log(spark, tables_dir)
    return events.duplicate_node_ids(raw, store.node_store(raw, columns=["id"]))


def stale_nodes(spark, tables_dir):
    """Stored nodes that their file's latest publication did not send again."""
    nodes = _nodes(spark, tables_dir, ["id", "file_path", "ast_path", "event_time"])
    return store.stale_nodes(nodes, topic_log(spark, tables_dir))


def replace_by_file_nodes(spark, tables_dir):
    """The node store keeping only each file's latest publication."""
    raw = topic_log(spark, tables_dir)
    nodes = _written_nodes(spark, tables_dir, "type", "file_path", "ast_path", "start_line", "end_line", "event_time")
    kept, _ = store.replace_by_file(nodes, store.edge_store(raw, nodes), raw)
    return kept


def replace_by_file_edges(spark, tables_dir):
    """The edge store without edges that touch a node left behind by its file's latest publication."""
    raw = topic_log(spark, tables_dir)
    nodes = _written_nodes(spark, tables_dir, "file_path", "ast_path", "event_time")
    _, edges = store.replace_by_file(nodes, store.edge_store(raw, nodes), raw)
    return edges


def file_graph_state(spark, tables_dir):
    """Per requested file: stored nodes and the edges leaving them."""
    nodes = _written_nodes(spark, tables_dir, "file_path")
    edges = store.edge_store(topic_log(spark, tables_dir), nodes, LINK_COLUMNS)
    return store.file_graph_state(nodes, edges, replay_requests(spark, tables_dir))


def latest_file_state(spark, tables_dir):
    """Per requested file: stored metadata documents, newest hash and time."""
    return store.latest_file_state(_metadata(spark, tables_dir), replay_requests(spark, tables_dir))


def resolved_edges(spark, tables_dir):
    """The latest version of each logged edge whose endpoints both exist."""
    return store.resolved_edges(topic_log(spark, tables_dir))


def dangling_edges(spark, tables_dir):
    """Logged edges with a missing endpoint, and which one."""
    return store.dangling_edges(topic_log(spark, tables_dir))


PENDING_CUT_KEY = "spark.graphloom.pendingCut"


def pending_edges(spark, tables_dir):
    """Edges pending at the cut time (setting spark.graphloom.pendingCut; default now)."""
    cut = spark.conf.get(PENDING_CUT_KEY, None)
    at: Column = F.current_timestamp() if cut is None else F.to_timestamp(F.lit(cut))
    return store.pending_edges(topic_log(spark, tables_dir), at)


def changed_files(spark, tables_dir):
    """Selected files that are new or whose hash differs from the stored one."""
    return replay.changed_files(corpus(spark, tables_dir), _metadata(spark, tables_dir))


def reconcile_graph(spark, tables_dir):
    """Per file what the corpus adds to, keeps in and removes from the stored graph; writes the stores that result."""
    raw = topic_log(spark, tables_dir)
    nodes = materialize(_nodes(spark, tables_dir), "stored-nodes")
    edges = materialize(store.edge_store(raw, nodes), "stored-edges")
    merged = reconcile.reconcile(graph(spark, tables_dir), corpus(spark, tables_dir), nodes, edges, schema_version(spark))
    for name, table in (("nodes", merged.nodes), ("edges", merged.edges)):
        _report(f"reconciled {name}: {table.inputFiles()[0].rsplit('/', 1)[0] if table.inputFiles() else 'none'}")
    return merged.files


def replay_audit(spark, tables_dir):
    """Per replayed file: store state before its first request and now, with verdicts."""
    return replay.replay_audit(topic_log(spark, tables_dir), replay_requests(spark, tables_dir))


def replay_deltas(spark, tables_dir):
    """Per twice-replayed file: changes made by the second replay (all zero when idempotent)."""
    return replay.replay_deltas(topic_log(spark, tables_dir), replay_requests(spark, tables_dir))


def id_overlap(spark, tables_dir):
    """Per record kind: ids derived from the corpus now versus ids held in the stores."""
    g = graph(spark, tables_dir, with_code=False)
    raw = topic_log(spark, tables_dir)
    nodes = _written_nodes(spark, tables_dir)
    sides = [
        ("node", True, g.node_rows.select("id")),
        ("edge", True, g.edges().select("id")),
        ("file", True, g.metadata().select("id")),
        ("node", False, nodes.select("id")),
        ("edge", False, store.edge_store(raw, nodes, LINK_COLUMNS).select("id")),
        ("file", False, store.metadata_store(raw).select("id")),
    ]
    tagged = None
    for kind, current, df in sides:
        part = df.select(F.lit(kind).alias("kind"), "id", F.lit(current).alias("current"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_id = tagged.groupBy("kind", "id").agg(
        F.bool_or("current").alias("in_current"), F.bool_or(~F.col("current")).alias("in_stored")
    )
    kinds = spark.createDataFrame([("node",), ("edge",), ("file",)], "kind string")
    counts = per_id.groupBy("kind").agg(
        F.count_if("in_current").alias("current_ids"),
        F.count_if("in_stored").alias("stored_ids"),
        F.count_if(F.col("in_current") & F.col("in_stored")).alias("common"),
    )
    zero = F.lit(0).cast("bigint")
    out = kinds.join(counts, "kind", "left").select(
        "kind", *[F.coalesce(F.col(c), zero).alias(c) for c in ("current_ids", "stored_ids", "common")]
    )
    return out.withColumn(
        "equal", (F.col("current_ids") == F.col("common")) & (F.col("stored_ids") == F.col("common"))
    )


def export_reports(spark, tables_dir):
    """Write three reports as CSV and JSON lines and read each copy back to check it.

    Each report is computed once (written to the work folder), then exported in
    both formats; rows is the row count read back, which must equal the
    report's own row count.
    """
    folder = scratch_path(spark, "reports")
    reports = {
        "category_summary": category_summary(spark, tables_dir),
        "file_parse_stats": graph(spark, tables_dir, persist=False, with_code=False).parse_stats(),
        "topic_offsets": topic_offsets(spark, tables_dir),
    }
    rows = []
    for name, df in reports.items():
        table = materialize(df, f"report-{name}")
        for report, fmt, written, path in sinks.export_report(table, folder, name):
            back = sinks.read_csv(spark, path, table.schema) if fmt == "csv" else sinks.read_json(spark, path, table.schema)
            missing = table.exceptAll(back).count() + back.exceptAll(table).count()
            if missing:
                raise RuntimeError(f"{report} as {fmt} did not read back unchanged ({missing} rows differ)")
            rows.append((report, fmt, written))
    return spark.createDataFrame(rows, "report string, format string, rows bigint")


# ---- reference SQL (DuckDB) of the queries defined in this module ----------------------
FILE_STABLE_IDS_SQL = f"""
WITH paths AS (SELECT replace(relative_path, '\\', '/') AS file_path FROM source_files)
SELECT file_path, {uuid5_sql('file_path')} AS file_id, {uuid5_sql("file_path || ':error'")} AS error_id
FROM paths
"""

_BREAKS = ["\\x0A", "\\x0B", "\\x0C", "\\x1C", "\\x1D", "\\x1E", "\\xC2\\x85", "\\xE2\\x80\\xA8", "\\xE2\\x80\\xA9"]
_BREAK_COUNT = " + ".join(f"(length(esc) - length(replace(esc, '{b}', ''))) // {len(b)}" for b in _BREAKS)
_ENDS_WITH_BREAK = " OR ".join(f"ends_with(esc, '{b}')" for b in _BREAKS)

LINE_COUNT_MISMATCH_SQL = f"""
WITH {CORPUS_CTE},
counted AS (
    SELECT m.relative_path, m.num_lines AS manifest_lines,
           (({_BREAK_COUNT}) + CASE WHEN length(esc) > 0 AND NOT ({_ENDS_WITH_BREAK}) THEN 1 ELSE 0 END)::INTEGER AS metadata_lines
    FROM manifest m JOIN files f USING (relative_path)
    WHERE f.content IS NOT NULL
)
SELECT * FROM counted WHERE manifest_lines <> metadata_lines
"""
