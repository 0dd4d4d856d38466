"""Connected components of a graph given by its links, by contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize, ship_package


def component_roots(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), for links (a, b) of long ids.

    Each partition first replaces its links by stars around the smallest id of what
    they connect. In each round every node then moves to the neighbour (or itself)
    that comes first, by id in the first round and pseudo-randomly later, and the
    links move along. That keeps components apart and whole, and leaves a fraction
    of the nodes, so long chains end after a number of rounds in the order of their
    length's logarithm. Nodes without a link to another node don't appear. Only
    links of the current round are held, as written tables; nothing is collected.
    """
    ship_package(links.sparkSession)
    edges = materialize(links.select("a", "b").mapInArrow(partition_stars, "a long, b long"), "links")
    moves, turn = [], 0
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64(F.lit(turn), "b") if turn else F.col("b")
        first = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(order.alias("order"), F.col("b").alias("id"))).alias("best")
        )
        order = F.xxhash64(F.lit(turn), "node") if turn else F.col("node")
        own = F.struct(order.alias("order"), F.col("node").alias("id"))
        move = materialize(first.select("node", F.least("best", own)["id"].alias("root")), "moves")
        moves.append(move)
        edges = materialize(
            _simple(
                edges.join(move.toDF("a", "c"), "a")
                .join(move.toDF("b", "d"), "b")
                .select(F.col("c").alias("a"), F.col("d").alias("b"))
            ),
            "links",
        )
        turn += 1
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return found


def partition_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (node, smallest id it is connected with) that connect what the given links (a, b) do."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    stars = [(node, top) for node in parent if (top := root(node)) != node]
    if stars:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*stars, strict=True)], ["a", "b"])


def _simple(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first, without links of a node to itself."""
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return links.filter("a <> b").select(low, high).distinct()
