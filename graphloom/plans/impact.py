"""How far a change to a function reaches: its direct and indirect callers.

A call names a function, so it may mean any function of that name in its repository, and
all functions of one name have the same callers. Callers are therefore collected for each
name, as sets of numbered functions and files, and every name passes its callers on to
the names that its functions call (``plans.reach``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.plans.graph import Graph
from graphloom.plans.numbering import with_running_totals
from graphloom.plans.reach import member_sets, passed_on
from graphloom.session import materialize

FUNCTION_TYPES = ("FunctionDef", "AsyncFunctionDef")
#: Kinds of members of a set of callers.
CALLERS, FILES = 0, 1


def repository(file_path: Column) -> Column:
    """The first part of a path."""
    return F.substring_index(file_path, "/", 1)


def change_impact(graph: Graph) -> DataFrame:
    """Per function: how many others call it directly, how many do so through any number of calls, and from how many files."""
    functions = _numbered_functions(graph)
    calls = graph.call_edges().select(F.col("source_id").alias("id"), F.col("callee").alias("called")).distinct()
    calls = calls.join(functions, "id").withColumn("next", _named(F.col("called")))
    calls = materialize(calls.join(functions.select(F.col("node").alias("next")).distinct(), "next", "left_semi"), "calls")
    steps = materialize(calls.select("node", "next").distinct(), "calls-by-name")
    members = F.inline(F.array(
        F.struct(F.lit(CALLERS).alias("kind"), F.col("number").alias("member")),
        F.struct(F.lit(FILES).alias("kind"), F.col("file_number").alias("member")),
    ))
    direct = materialize(member_sets(calls.select(F.col("next").alias("node"), members)), "callers")
    near, far = _callers_of(functions, direct, "direct"), _callers_of(functions, passed_on(direct, steps), "all")
    return functions.join(near, "id", "left").join(far, "id", "left").select(
        "id", "file_path", "name", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("direct_callers", "all_callers")],
        F.coalesce("all_files", F.lit(0).cast("long")).alias("files"),
    )


def _named(name: Column) -> Column:
    """A name within the repository of its file."""
    return F.concat(repository(F.col("file_path")), F.lit("/"), name)


def _numbered_functions(graph: Graph) -> DataFrame:
    """All functions, numbered from 1. Each file's numbers start at a byte of the bitmaps: ``first`` to ``last``."""
    found = graph.node_rows.filter(F.col("type").isin(*FUNCTION_TYPES)).select("id", "file_path", F.col("prop_value").alias("name"))
    files = found.groupBy("file_path").agg(F.count(F.lit(1)).alias("functions"))
    starts = with_running_totals(files, ["file_path"], first=F.ceil(F.col("functions") / 8) * 8, file_number=F.lit(1))
    place = F.row_number().over(Window.partitionBy("file_path").orderBy("id"))
    return materialize(
        found.withColumn("place", place).join(starts, "file_path").select(
            "id", "file_path", "name", _named(F.col("name")).alias("node"),
            (F.col("first") + F.col("place")).alias("number"), (F.col("first") + 1).alias("first"),
            (F.col("first") + F.col("functions")).alias("last"), (F.col("file_number") + 1).alias("file_number"),
        ), "functions",
    )


def _callers_of(functions: DataFrame, callers: DataFrame, which: str) -> DataFrame:
    """(id, {which}_callers, {which}_files): callers of each called function's name, without the function itself."""
    size = lambda kind: F.sum(F.when(F.col("kind") == kind, F.bitmap_count("members")).otherwise(0))
    totals = callers.groupBy("node").agg(size(CALLERS).alias("functions"), size(FILES).alias("files"))
    # A function that calls itself, also through others, must not count, nor its file without another caller in it.
    bucket = F.explode(F.sequence(F.bitmap_bucket_number("first"), F.bitmap_bucket_number("last"))).alias("bucket")
    own = functions.select("id", "node", "number", "first", "last", bucket).join(callers.filter(F.col("kind") == CALLERS), ["node", "bucket"])
    within = lambda n: F.when(F.bitmap_bucket_number(n) == F.col("bucket"), F.bitmap_bit_position(n))
    from_byte = F.floor(F.coalesce(within("first"), F.lit(0)) / 8).cast("int")
    to_byte = F.floor(F.coalesce(within("last"), F.lit(32767)) / 8).cast("int")
    byte = F.conv(F.hex(F.substring("members", F.floor(within("number") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    itself = F.coalesce(F.call_function("getbit", byte, (within("number") % 8).cast("int")), F.lit(0))
    beside = own.groupBy("id").agg(
        F.sum(itself).alias("itself"), F.sum(F.bitmap_count(F.substring("members", from_byte + 1, to_byte - from_byte + 1))).alias("in_file")
    )
    alone = (F.col("itself") == 1) & (F.col("in_file") == 1)
    return functions.select("id", "node").join(totals, "node").join(beside, "id", "left").select(
        "id", (F.col("functions") - F.coalesce("itself", F.lit(0))).alias(f"{which}_callers"),
        (F.col("files") - F.coalesce(alone.cast("int"), F.lit(0))).alias(f"{which}_files"),
    )
