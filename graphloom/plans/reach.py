"""What reaches what in a directed graph, cycles included: sets of numbered members, passed on in rounds.

A set is kept as bitmaps of 4 kB, one for each range of numbers (``bucket``) with a
member, so no task ever holds a whole set. Columns: node, kind, bucket, members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize

SET = ["node", "kind", "bucket"]


def member_sets(rows: DataFrame) -> DataFrame:
    """The sets of rows (node, kind, member); members count from 1."""
    return rows.withColumn("bucket", F.bitmap_bucket_number("member")).groupBy(*SET).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("member")).alias("members")
    )


def passed_on(sets: DataFrame, steps: DataFrame) -> DataFrame:
    """The sets after every node has passed its members on along all ``steps`` (node, next), however long the way.

    In each round only sets that have grown are sent. A cycle ends when its sets are full.
    """
    known = fresh = sets
    while not fresh.isEmpty():
        sent = fresh.join(steps, "node").select(F.col("next").alias("node"), "kind", "bucket", "members")
        sent = sent.groupBy(*SET).agg(F.bitmap_or_agg("members").alias("members")).withColumn("before", F.lit(0).cast("long"))
        both = known.select(*SET, "members", F.bitmap_count("members").alias("before")).unionByName(sent)
        merged = both.groupBy(*SET).agg(F.bitmap_or_agg("members").alias("members"), F.max("before").alias("before"))
        known = materialize(merged.withColumn("grown", F.bitmap_count("members") > F.col("before")), "reached")
        fresh = known.filter("grown")
    return known.select(*SET, "members")
