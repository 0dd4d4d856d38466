"""Near duplicates among vectors: all pairs above a cosine, by an epsilon grid order join.

Unit vectors with a high cosine are close, and stay as close or closer when only some
coordinates count. So vectors are turned onto their principal axes and sorted by the
cells of a grid over the leading ones, whose width is the largest distance of a link.
The order is cut into blocks. Blocks whose bounds are further apart than that are never
joined, and within a join of two blocks the same holds for their halves, and so on.

Vectors spread evenly in many dimensions can't be told apart by bounds, so then all blocks
meet, and each is sent to as many tasks as there are blocks. Blocks are therefore as large
as memory allows, but small enough to give every core some pairs of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import component_roots
from graphloom.session import materialize, ship_package

#: Leading axes in the grid, and vectors in the smallest part of a block that is bounded.
AXES, PART_ROWS = 6, 128
#: Largest size of a block, and the number of vectors below which it isn't cut further for more tasks.
BLOCK_BYTES, LEAST_BLOCK_ROWS = 8 << 20, 1024


def near_duplicate_groups(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """For each row its vec_id, n_links and component_id, from vec_id and embedding.

    ``n_links`` counts the other rows with a cosine of at least ``least_cosine`` (over 0),
    ``component_id`` is the smallest vec_id that links reach, the own included. Vectors
    that are null, empty, zero, or hold null or non-finite numbers link with nothing, and
    those of different lengths don't link. Equal vectors are compared once, and count as
    often as they stand there. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.exists("embedding", lambda x: x != 0)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    rows = vectors.select("vec_id", values.alias("embedding")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    alike = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    nodes = materialize(alike.withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = None
    for size in [row[0] for row in nodes.select(F.size("embedding")).distinct().collect()]:
        found = _links(nodes.filter(F.size("embedding") == size), size, least_cosine)
        links = found if links is None else links.unionAll(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = materialize(links, "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = materialize(component_roots(links.select(F.col("node").alias("a"), F.col("root").alias("b"))), "roots")
    firsts = roots.join(nodes.select("node", "first_id"), "node").groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = roots.join(firsts, "root").select("node", "group_id")
    nodes = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_id", "first_id").alias("component_id"),
    )
    linked = rows.filter("usable").join(nodes, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionAll(rows.filter("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))


def _units(embeddings: pa.Array, size: int) -> np.ndarray:
    values = embeddings.flatten().to_numpy().reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def principal_axes(nodes: DataFrame, size: int) -> np.ndarray:
    """All axes of the unit vectors' spread, the widest first; each partition sends its own sum."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            units = _units(batch.column("embedding"), size)
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(list(total))], ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        sums = np.sum(lines.column("sums").to_pylist(), axis=0)
        return pa.table({"line": lines.column("line").slice(0, 1), "sums": pa.array([sums])})

    schema = "line long, sums array<double>"
    lines = nodes.select("embedding").mapInArrow(partition, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.linalg.eigh(np.array([row.sums for row in sorted(lines)]))[1][:, ::-1]


def rows_of_block(vectors: int, size: int, cores: int) -> int:
    """Vectors in each block, so that there are about two pairs of blocks for each core."""
    wanted = max(LEAST_BLOCK_ROWS, math.ceil(vectors / math.sqrt(4 * cores)))
    return max(1, min(wanted, BLOCK_BYTES // (8 * size)))


def _links(nodes: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """(node, links, root): links of a node within one pair of blocks, and the least node they reach there."""
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    axes, leading = principal_axes(nodes, size), min(AXES, size)
    count, cores = nodes.count(), nodes.sparkSession.sparkContext.defaultParallelism
    block_rows = rows_of_block(count, size, cores)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column("embedding"), size) @ axes
            cells = np.floor(units[:, :leading] / reach).astype(np.int64)
            arrays = [batch.column("node"), batch.column("copies"), pa.array(list(cells)), pa.array(list(units))]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "copies", "cells", "unit"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in [*batches, None]:
            while rows >= block_rows or (batch is None and rows):
                table = pa.Table.from_batches(held).combine_chunks()
                block, rest = table.slice(0, block_rows), table.slice(block_rows)
                held, rows = rest.to_batches(), len(rest)
                units = block.column("unit").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
                ids, copies = (block.column(name).to_numpy() for name in ("node", "copies"))
                bounds = [units[:, :leading].min(0), units[:, :leading].max(0)]
                contents = [x.tobytes() for x in (ids, copies, units)]
                columns = [[int(ids[0])], *([x] for x in bounds), *([x] for x in contents)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], BLOCK_COLUMNS)
            if batch is not None and len(batch):
                held.append(batch)
                rows += len(batch)

    placed = nodes.select("node", "copies", "embedding").mapInArrow(place, "node long, copies long, cells array<long>, unit array<double>")
    parts = max(1, count // (4 * block_rows))  # several blocks each, as the last one may be small
    ordered = placed.repartitionByRange(parts, "cells", "node").sortWithinPartitions("cells", "node")
    kind = "block long, low array<double>, high array<double>, ids binary, copies binary, units binary"
    blocks = materialize(ordered.mapInArrow(cut, kind), "blocks")

    # Blocks meet if they share a cell of the first axis, widened by one; their bounds on all leading axes decide.
    first = lambda bound: F.floor(F.get(bound, F.lit(0)) / reach)
    bounds = blocks.select("block", "low", "high", F.explode(F.sequence(first("low") - 1, first("high") + 1)).alias("cell"))
    others = blocks.select(
        F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"),
        F.explode(F.sequence(first("low"), first("high"))).alias("cell"),
    )
    gap = F.zip_with(F.zip_with("low2", "high", lambda a, b: a - b), F.zip_with("low", "high2", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    near = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x) <= reach * reach
    pairs = bounds.join(others, "cell").filter(F.col("block") <= F.col("other")).filter(near).select("block", "other").distinct()
    pairs = materialize(pairs, "block-pairs")
    # The pairs are far smaller than the blocks, so each block is sent once for each pair, and only then.
    contents = ["ids", "copies", "units"]
    first_end = pairs.join(blocks, "block").select("block", "other", F.lit(0).alias("end"), *contents)
    second_end = pairs.filter("block <> other").join(blocks.withColumnRenamed("block", "other"), "other")
    ends = first_end.unionByName(second_end.select("block", "other", F.lit(1).alias("end"), *contents))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for i in range(len(batch)):
                block, other, end, *parts = (column[i] for column in batch.columns)
                here = _block(parts, size)
                if block == other:
                    yield linked(here, here, True, least_cosine)
                elif end.as_py() == 0:
                    held = here
                else:
                    yield linked(held, here, False, least_cosine)

    tasks = max(1, min(pairs.count(), 50 * cores))
    ordered = ends.repartition(tasks, "block", "other").sortWithinPartitions("block", "other", "end")
    return ordered.mapInArrow(compare, "node long, links long, root long")


BLOCK_COLUMNS = ["block", "low", "high", "ids", "copies", "units"]


def _block(parts: list[pa.Scalar], size: int) -> tuple[np.ndarray, ...]:
    ids, copies, units = (part.as_buffer() for part in parts)
    return np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64), np.frombuffer(units).reshape(-1, size)


def linked(a: tuple, b: tuple, same: bool, least_cosine: float) -> pa.RecordBatch:
    """The links between two blocks, or within one, as a row for each linked node."""
    reach = np.sqrt(2 - 2 * least_cosine) + 1e-9
    ids = a[0] if same else np.concatenate([a[0], b[0]])
    shift = 0 if same else len(a[0])  # place of the second block's first node
    counts = np.zeros(len(ids), np.int64)
    stars: list[tuple[np.ndarray, np.ndarray]] = []

    def join(i: np.ndarray, j: np.ndarray) -> None:
        if same and i[0] > j[-1]:
            return  # the other half of a symmetric join
        x, y = a[2][i], b[2][j]
        gap = np.maximum(0, np.maximum(x[:, :AXES].min(0) - y[:, :AXES].max(0), y[:, :AXES].min(0) - x[:, :AXES].max(0)))
        if gap @ gap > reach * reach:
            return
        if len(i) > PART_ROWS or len(j) > PART_ROWS:
            for half in np.array_split(i, 2) if len(i) > PART_ROWS else [i]:
                for other in np.array_split(j, 2) if len(j) > PART_ROWS else [j]:
                    join(half, other)
            return
        near = x @ y.T >= least_cosine
        if same:
            near &= i[:, None] < j[None, :]
        if near.any():
            counts[i] += near @ b[1][j]
            counts[j + shift] += a[1][i] @ near
            stars.append(part_stars(near, i, j + shift))

    if len(a[0]) and len(b[0]):
        join(np.arange(len(a[0])), np.arange(len(b[0])))
    roots = ids.copy()
    one, two = (np.concatenate(x) for x in zip(*stars, strict=True)) if stars else (np.zeros(0, int),) * 2
    while len(one):  # the least id moves along the links until nothing changes
        least = np.minimum(roots[one], roots[two])
        if np.array_equal(least, roots[one]) and np.array_equal(least, roots[two]):
            break
        np.minimum.at(roots, one, least)
        np.minimum.at(roots, two, least)
    some = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, counts, roots)], ["node", "links", "root"])


def part_stars(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row and column with the first node that it is connected to by the links ``near``.

    However many links there are, these connect the same nodes and are no more than the nodes.
    """
    none = max(rows[-1], columns[-1]) + 1
    of_rows, of_columns = rows, columns
    while True:
        new_rows = np.minimum(of_rows, np.where(near, of_columns, none).min(axis=1))
        new_columns = np.minimum(of_columns, np.where(near, new_rows[:, None], none).min(axis=0))
        if np.array_equal(new_rows, of_rows) and np.array_equal(new_columns, of_columns):
            break
        of_rows, of_columns = new_rows, new_columns
    some_rows, some_columns = near.any(axis=1), near.any(axis=0)
    return np.append(rows[some_rows], columns[some_columns]), np.append(of_rows[some_rows], of_columns[some_columns])
