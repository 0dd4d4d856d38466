"""Brings a stored graph in line with the corpus: what to insert, keep and delete, and the stores that result.

Ingest only ever adds and replaces, so edits and removed files leave nodes and edges
behind. Here the fresh graph of every file that parses replaces its stored one, and files
that left the corpus lose theirs. Files that don't parse keep what is stored for them, as
do files that are in the corpus but not selected for extraction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.plans.graph import Graph
from graphloom.plans.store import EDGE_COLUMNS, NODE_COLUMNS
from graphloom.session import materialize
from graphloom.sources.corpus import normalized_path

COUNTS = [f"{kind}_{change}" for kind in ("nodes", "edges") for change in ("added", "kept", "removed")]


class Reconciled(NamedTuple):
    """``files`` has a row per file with its state and counts of ids; ``nodes`` and ``edges`` are the new stores."""

    files: DataFrame
    nodes: DataFrame
    edges: DataFrame


def reconcile(graph: Graph, corpus: DataFrame, nodes: DataFrame, edges: DataFrame, schema_version: str) -> Reconciled:
    """Compares the graph of ``corpus`` with the stored ``nodes`` and ``edges``, and merges them."""
    paths = corpus.select(normalized_path(F.col("relative_path")).alias("file_path"))
    gone = nodes.select("file_path").filter("file_path IS NOT NULL").distinct().join(paths, "file_path", "left_anti")
    files = graph.parsed_files().select("file_path", F.lit("parsed").alias("found")).unionByName(
        graph.errors().select("file_path", F.lit("failed").alias("found"))
    ).unionByName(gone.withColumn("found", F.lit("gone")))
    files = materialize(files, "files")
    return Reconciled(_compared(files, graph, nodes, edges), *_merged(files, graph, nodes, edges, schema_version))


def _compared(files: DataFrame, graph: Graph, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per file its state, and the ids that only the corpus has, both have, or only the store has."""
    owners = nodes.select(F.col("id").alias("source_id"), "file_path")
    sides = [
        ("nodes", True, graph.node_rows), ("edges", True, graph.edges()),
        ("nodes", False, nodes), ("edges", False, edges.select("id", "source_id").join(owners, "source_id")),
    ]
    tagged = None
    for kind, fresh, rows in sides:
        part = rows.select("file_path", F.lit(kind).alias("kind"), "id", F.lit(fresh).alias("fresh"))
        tagged = part if tagged is None else tagged.unionByName(part)
    ids = tagged.filter("file_path IS NOT NULL").groupBy("file_path", "kind", "id").agg(
        F.bool_or("fresh").alias("fresh"), F.bool_or(~F.col("fresh")).alias("stored")
    )
    change = {"added": "fresh AND NOT stored", "kept": "fresh AND stored", "removed": "stored AND NOT fresh"}
    counts = ids.groupBy("file_path").agg(
        *[F.count_if(F.expr(f"kind = '{kind}' AND {test}")).alias(f"{kind}_{name}") for kind in ("nodes", "edges") for name, test in change.items()]
    )
    found = files.join(counts, "file_path", "left").fillna(0, COUNTS)
    state = (
        F.when(F.col("found") != "parsed", F.col("found"))
        .when(F.expr("nodes_kept + nodes_removed = 0"), "new")
        .when(F.expr("nodes_added + nodes_removed + edges_added + edges_removed = 0"), "unchanged")
        .otherwise("changed")
    )
    # A file that can't be parsed has no fresh ids; all that is stored for it stays.
    failed = F.col("found") == "failed"
    spared = [F.when(~failed, F.col(c)).otherwise(F.col(c.replace("kept", "removed")) if c.endswith("kept") else 0).alias(c) for c in COUNTS]
    return found.select("file_path", state.alias("state"), *spared)


def _merged(files: DataFrame, graph: Graph, nodes: DataFrame, edges: DataFrame, schema_version: str) -> tuple[DataFrame, DataFrame]:
    """The stores with the fresh graph of parsed files, and what is stored for files that are neither parsed nor gone."""
    stamps = {"schema_version": F.lit(schema_version), "event_time": graph.run_time}
    fresh_nodes = graph.nodes().withColumns({"label": F.col("type"), **stamps}).select(*NODE_COLUMNS)
    fresh_edges = graph.edges().withColumns(stamps).select(*EDGE_COLUMNS)
    replaced = files.filter("found <> 'failed'").select("file_path")
    old_nodes = nodes.join(replaced, "file_path", "left_anti").join(fresh_nodes.select("id"), "id", "left_anti").select(*NODE_COLUMNS)
    merged = materialize(fresh_nodes.unionByName(old_nodes), "reconciled-nodes")
    sources, targets = old_nodes.select(F.col("id").alias("source_id")), merged.select(F.col("id").alias("target_id"))
    old_edges = edges.join(sources, "source_id", "left_semi").join(targets, "target_id", "left_semi").select(*EDGE_COLUMNS)
    # One row for each id, the fresh one where there is one, in a single pass over the fresh edges.
    both = fresh_edges.withColumn("fresh", F.lit(True)).unionByName(old_edges.withColumn("fresh", F.lit(False)))
    values = F.struct(*[name for name in EDGE_COLUMNS if name != "id"])
    merged_edges = both.groupBy("id").agg(F.max_by(values, "fresh").alias("_r")).select("id", "_r.*")
    return merged, materialize(merged_edges, "reconciled-edges")
