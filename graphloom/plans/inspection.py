"""What happens in and between the functions of a corpus: their complexity, and values that calls hand on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.ids import node_id
from graphloom.operators.flows import FLOW_SCHEMA, file_flows
from graphloom.plans.graph import Graph
from graphloom.plans.impact import FUNCTION_TYPES
from graphloom.session import ship_package

#: Nodes that add a way through the function they stand in.
BRANCH_TYPES = ("If", "IfExp", "For", "AsyncFor", "While", "ExceptHandler", "comprehension", "match_case")
#: Calls of a file that one task follows.
CALLS_PER_TASK = 2000


def function_metrics(graph: Graph) -> DataFrame:
    """Per function: its lines without decorators, its cyclomatic complexity and the calls in it.

    A node counts for the innermost function around it. The path of a node names all
    that is around it, so every count comes from one aggregation and no join.
    """
    path, kind = F.col("ast_path"), F.col("type")
    is_function = kind.isin(*FUNCTION_TYPES)
    is_operand = F.substring_index(path, "/", -2).startswith("BoolOp@")
    around = F.regexp_extract(path, r"^(.*/(?:Async)?FunctionDef\[[^/]*)/", 1)
    rows = graph.node_rows.filter(is_function | kind.isin("BoolOp", "Call", *BRANCH_TYPES) | is_operand)
    # Below a BoolOp stand its operands and the operator: n operands are n + 1 nodes and count n - 1.
    ways = kind.isin(*BRANCH_TYPES).cast("long") + is_operand.cast("long") - 2 * (kind == "BoolOp").cast("long")
    of_function = lambda value: F.max(F.when(is_function, value))
    counted = rows.select("*", F.when(is_function, path).otherwise(around).alias("function")).filter("function <> ''")
    return counted.groupBy("file_path", "function").agg(
        of_function(F.col("prop_value")).alias("name"),
        of_function(F.col("end_line") - F.col("start_line") + 1).alias("lines"),
        (F.sum(ways) + 1).alias("complexity"),
        F.count_if(kind == "Call").alias("calls"),
    ).select(node_id(F.col("file_path"), F.col("function")).alias("id"), "file_path", "name", "lines", "complexity", "calls")


def trace_data_flows(graph: Graph, sources: Sequence[str] | None = None, sinks: Sequence[str] | None = None) -> DataFrame:
    """Pairs of calls where the second receives a value that came from the first, over any number of assignments.

    ``sources`` and ``sinks`` are called names; without them all calls count.
    ``assignments`` is the fewest reads of assigned names on the way, 0 for a call within
    the other's arguments. Values are followed within a file, as definitions are. A file
    with many calls goes to several tasks, each of which follows some of its calls.
    """
    ship_package(graph.syntax.sparkSession)
    named = lambda names: F.lit(True) if names is None else F.col("callee").isin(*names)
    rows = graph.node_rows.filter("callee IS NOT NULL OR definition_id IS NOT NULL OR size(defines) > 0").select(
        "file_path", "seq", "id", "ast_path", "start_line", "callee", "definition_id",
        _or_false(named(sources)).alias("start"), _or_false(named(sinks)).alias("end"),
    )
    tasks = F.ceil(F.count_if("start") / CALLS_PER_TASK).cast("int")
    files = rows.groupBy("file_path").agg(tasks.alias("tasks"), F.max("end").alias("has_end")).filter("tasks > 0 AND has_end")
    shared = rows.join(files, "file_path").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    shared = shared.withColumn("start", F.col("start") & (F.col("seq") % F.col("tasks") == F.col("task")))
    return shared.drop("tasks", "has_end").groupBy("file_path", "task").applyInArrow(file_flows, FLOW_SCHEMA)


def _or_false(condition: Column) -> Column:
    """Whether a node is a call that meets ``condition``."""
    return F.col("callee").isNotNull() & F.coalesce(condition, F.lit(False))
