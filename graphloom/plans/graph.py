"""Code property graph extraction as Spark jobs.

Pipeline: corpus -> classification -> selected source files -> syntax table
(``operators.syntax``, one Python pass per file) -> ids and edges as relational
queries on that table:

    AST   parent -> child
    CFG   previous statement or expression in traversal order -> this one
    DFG   latest earlier statement that binds a name -> each read of the name
    CALL  innermost enclosing function -> call

The parser notes the ids of both ends, so every edge comes from the row of its target:
no join, and one pass over the syntax table for all kinds. The table is written to the shared work folder
(``materialize``) only where several outputs are derived from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.ids import edge_id, error_id, file_id
from graphloom.functions.text import splitlines_count
from graphloom.operators.syntax import SYNTAX_SCHEMA, extract_batches
from graphloom.plans.discovery import classify, with_text
from graphloom.session import materialize, ship_package

PROPERTIES_TYPE = T.MapType(T.StringType(), T.StringType(), True)
#: Edge kinds, and the column of a syntax row that holds the source of its edge, if it has one.
EDGE_SOURCES = {"AST": "parent_id", "CFG": "prev_flow_id", "DFG": "definition_id", "CALL": "caller_id"}


def run_time_column(at: dt.datetime | str | None) -> Column:
    """The run time T as a timestamp column: a fixed value, or the query's start time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        return F.to_timestamp(F.lit(at))
    return F.lit(at).cast("timestamp")


def selected_texts(corpus: DataFrame, limit: int = 0, files: DataFrame | list[str] | None = None) -> DataFrame:
    """Files to extract with their text: 'source' files, or exactly the named files.

    ``files`` is a list of paths or a DataFrame with a ``file_path`` column.

    Columns: file_path, text, size_bytes, sha256, num_lines (line count as
    ``str.splitlines`` gives it), content_is_null.
    """
    texts = classify(with_text(corpus))
    if isinstance(files, DataFrame):
        wanted = files.select(F.col("file_path").alias("relative_path"))
        chosen = texts.join(wanted, "relative_path", "left_semi")
    elif files is not None:
        wanted = corpus.sparkSession.createDataFrame(
            [(f,) for f in sorted(set(files))], "relative_path string"
        )
        chosen = texts.join(wanted, "relative_path", "left_semi")
    else:
        chosen = texts.filter(F.col("category") == "source")
        if limit and limit > 0:
            first = chosen.select("relative_path").orderBy("relative_path").limit(limit)
            chosen = chosen.join(first, "relative_path", "left_semi")
    return chosen.select(
        F.col("relative_path").alias("file_path"),
        "text",
        "size_bytes",
        F.sha2(F.encode("text", "UTF-8"), 256).alias("sha256"),
        splitlines_count(F.col("text")).alias("num_lines"),
    )


def parse_files(texts: DataFrame, with_code: bool = True, with_copies: bool = False) -> DataFrame:
    """The raw syntax table (node, file and error rows) of a ``selected_texts`` frame.

    Parsing is CPU-bound and cannot be split inside a file, so the files are first
    spread by a hash of their path (deterministic, hence safe to retry).
    """
    spark = texts.sparkSession
    ship_package(spark)
    # At least a partition for each core: adaptive execution would merge these by size alone.
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = texts.select("file_path", "text", "size_bytes", "sha256", "num_lines").repartition(parts, "file_path")
    return spread.mapInArrow(
        partial(extract_batches, with_code=with_code, with_copies=with_copies), SYNTAX_SCHEMA
    )


@dataclass
class Graph:
    """Graph tables derived from one syntax table.

    ``syntax`` is the raw output of ``parse_files``; ``run_time`` is T, the time
    stamped on metadata and error records.
    """

    syntax: DataFrame
    run_time: Column

    @classmethod
    def extract(
        cls,
        corpus: DataFrame,
        limit: int = 0,
        files: DataFrame | list[str] | None = None,
        with_code: bool = True,
        at: dt.datetime | str | None = None,
        persist: bool = True,
        with_copies: bool = False,
    ) -> "Graph":
        raw = parse_files(selected_texts(corpus, limit, files), with_code, with_copies)
        if persist:
            raw = materialize(raw, "syntax")
        return cls(raw, run_time_column(at))

    # ---- nodes -------------------------------------------------------------
    @cached_property
    def node_rows(self) -> DataFrame:
        return self.syntax.filter(F.col("kind") == "node")

    def nodes(self) -> DataFrame:
        """One row per syntax node: id, path, position, code and property bag."""
        props = F.when(F.col("prop_key").isNull(), F.create_map().cast(PROPERTIES_TYPE)).otherwise(
            F.create_map(F.col("prop_key"), F.col("prop_value"))
        )
        return self.node_rows.select(
            "id", "file_path", "seq", "type", "ast_path",
            "start_line", "start_column", "end_line", "end_column",
            F.coalesce(F.col("code"), F.lit("")).alias("code"),
            props.alias("properties"),
        )

    # ---- edges -------------------------------------------------------------
    def edges(self, *kinds: str) -> DataFrame:
        """Edges of the given kinds, else of all: id, file_path, source_id, target_id, type, callee (CALL only)."""
        ends = [
            F.when(F.col(EDGE_SOURCES[k]).isNotNull(), F.struct(F.col(EDGE_SOURCES[k]).alias("source_id"), F.lit(k).alias("type")))
            for k in kinds or EDGE_SOURCES
        ]
        linked = self.node_rows.select("file_path", F.col("id").alias("target_id"), "callee", F.inline(F.array_compact(F.array(*ends))))
        kind = F.col("type")
        return linked.select(
            edge_id(F.col("file_path"), F.col("source_id"), F.col("target_id"), kind).alias("id"),
            "file_path", "source_id", "target_id", "type", F.when(kind == "CALL", F.col("callee")).alias("callee"),
        )

    def ast_edges(self) -> DataFrame:
        return self.edges("AST").drop("callee")

    def cfg_edges(self) -> DataFrame:
        return self.edges("CFG").drop("callee")

    def dfg_edges(self) -> DataFrame:
        return self.edges("DFG").drop("callee")

    def call_edges(self) -> DataFrame:
        return self.edges("CALL")

    def variable_definitions(self) -> DataFrame:
        """(file_path, name, def_id, def_seq): names bound by Assign / AnnAssign statements."""
        return self.node_rows.filter(F.size("defines") > 0).select(
            "file_path",
            F.explode(F.array_distinct("defines")).alias("name"),
            F.col("id").alias("def_id"),
            F.col("seq").alias("def_seq"),
        )

    def duplicate_functions(self) -> DataFrame:
        """Functions with at least one copy, renamed or not; needs a graph extracted ``with_copies``.

        ``group_id`` is the lowest id among a function and its copies.
        """
        functions = self.node_rows.filter("fingerprint IS NOT NULL").select(
            "id", "file_path", F.col("prop_value").alias("name"), "fingerprint", F.col("inner_nodes").alias("nodes")
        )
        groups = functions.groupBy("fingerprint").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("copies"))
        return functions.join(groups.filter("copies > 1"), "fingerprint").select("id", "file_path", "name", "group_id", "copies", "nodes")

    # ---- files -------------------------------------------------------------
    def parsed_files(self) -> DataFrame:
        """One row per parsed file: file_path, size_bytes, sha256, num_lines, nodes."""
        return self.syntax.filter(F.col("kind") == "file").select(
            "file_path", "size_bytes", "sha256", "num_lines", F.col("n_nodes").alias("nodes")
        )

    def metadata(self) -> DataFrame:
        """One metadata record per successfully extracted file."""
        return self.parsed_files().select(
            file_id(F.col("file_path")).alias("id"),
            "file_path", "size_bytes", "sha256", "num_lines",
            F.lit("SUCCESS").alias("status"),
            self.run_time.alias("processed_at"),
        )

    def errors(self) -> DataFrame:
        """One error record per selected file that cannot be read or parsed."""
        return self.syntax.filter(F.col("kind") == "error").select(
            error_id(F.col("file_path")).alias("id"),
            "file_path", "error_type", "error_message", "stack_trace",
            self.run_time.alias("occurred_at"),
        )

    # ---- reports -----------------------------------------------------------
    def file_counts(self) -> DataFrame:
        """Per selected file, in one aggregation: lines, hash, nodes, edges per kind, and the error type."""
        kinds = [F.count(source).alias(kind.lower()) for kind, source in EDGE_SOURCES.items()]
        counts = self.syntax.groupBy("file_path").agg(
            F.max("num_lines").alias("num_lines"), F.max("sha256").alias("sha256"),
            F.max("n_nodes").alias("nodes"), F.max("error_type").alias("error_type"), *kinds,
        )
        return counts.withColumn("edges", F.expr("ast + cfg + dfg + call"))

    def parse_stats(self) -> DataFrame:
        """Per parsed file: lines, 12-character hash, nodes, edges and edges per kind."""
        return self.file_counts().filter("nodes IS NOT NULL").select(
            "file_path", "num_lines", F.substring("sha256", 1, 12).alias("sha256_short"),
            "nodes", "edges", "ast", "cfg", "dfg", "call",
        )

    def dry_run(self) -> DataFrame:
        """Per selected file: parsed or not, node and edge counts, and the error type."""
        return self.file_counts().select(
            "file_path", F.col("nodes").isNotNull().alias("parsed"),
            F.coalesce("nodes", F.lit(0).cast("bigint")).alias("nodes"), "edges", "error_type",
        )

    def run_summary(self) -> DataFrame:
        """One row: files selected, parsed and failed; nodes and edges emitted."""
        return run_totals(self.dry_run())

    def validate(self) -> DataFrame:
        """Per file: surplus node and edge rows, dangling edges, and the verdict."""
        return validated(self.node_rows, self.edges())

    def edge_kind_counts(self) -> DataFrame:
        """Edges per kind that occurs, most first."""
        return (
            self.edges().groupBy("type").agg(F.count(F.lit(1)).alias("edges"))
            .orderBy(F.desc("edges"), "type")
        )


def validated(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per file: surplus node and edge rows, edge rows without their source or target node, and the verdict.

    Nodes and both ends of every edge are shuffled once, to the task of their node. From
    there on only edges that miss a node remain apart, so that one which misses both counts once.
    """
    end = lambda name: F.struct(F.col(f"{name}_id").alias("node"), F.lit(name).alias("role"))
    ends = edges.select("file_path", F.col("id").alias("edge"), F.inline(F.array(end("source"), end("target"))))
    rows = nodes.select("file_path", F.lit(None).cast("string").alias("edge"), F.col("id").alias("node"), F.lit("node").alias("role"))
    rows = rows.unionByName(ends).repartition("file_path", "node")
    counted = rows.groupBy("file_path", "node", "edge", "role").agg(F.count(F.lit(1)).alias("copies"))
    is_node = F.max(F.col("role") == "node").over(Window.partitionBy("file_path", "node"))
    surplus = lambda name: F.sum(F.when(F.col("role") == name, F.col("copies") - 1).otherwise(0))
    found = counted.withColumn("missing", F.when(~is_node, F.col("edge"))).groupBy("file_path", "missing").agg(
        surplus("node").alias("nodes"), surplus("source").alias("edges"), F.max("copies").alias("copies")
    )
    report = found.groupBy("file_path").agg(
        F.sum("nodes").alias("duplicate_nodes"), F.sum("edges").alias("duplicate_edges"),
        F.sum(F.when(F.col("missing").isNotNull(), F.col("copies")).otherwise(0)).alias("dangling_edges"),
    )
    return report.withColumn("valid", F.expr("duplicate_nodes + duplicate_edges + dangling_edges = 0"))


def run_totals(dry_run: DataFrame) -> DataFrame:
    """One row of totals over the rows of ``Graph.dry_run``."""
    zero = F.lit(0).cast("bigint")
    return dry_run.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("parsed").alias("parsed"),
        F.count_if(~F.col("parsed")).alias("failed"),
        F.coalesce(F.sum("nodes"), zero).alias("nodes"),
        F.coalesce(F.sum("edges"), zero).alias("edges"),
    )


def callee_counts(call_edges: DataFrame) -> DataFrame:
    """Per called name: call sites, distinct calling functions and files, most calls first."""
    return (
        call_edges.groupBy("callee")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("source_id").alias("callers"),
            F.count_distinct("file_path").alias("files"),
        )
        .orderBy(F.desc("calls"), "callee")
    )
