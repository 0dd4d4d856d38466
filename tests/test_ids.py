"""Stable ids: the UUID v5 column expression against Python's uuid module."""

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphloom.functions.ids import uuid5

# Ids of a file, a node and an edge of docs/source/_config.py, as published before.
RECORDED = [
    ("docs/source/_config.py", "fbc8c700-7469-5400-898f-bd8616625351"),
    ("docs/source/_config.py:Module@0:0-0:0", "b5453b47-07b0-5ad7-beb3-42b79396bb76"),
    (
        "docs/source/_config.py:b5453b47-07b0-5ad7-beb3-42b79396bb76->b8030daa-556d-5866-a3e1-dba25a7acfaa:AST",
        "5a01cb7a-4332-5df7-8964-570b8f7935a6",
    ),
]


def test_recorded_ids(spark):
    df = spark.createDataFrame(RECORDED, "name string, expected string")
    rows = df.select("expected", uuid5(F.col("name")).alias("got")).collect()
    assert all(r.got == r.expected for r in rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40).filter(lambda s: "\ud800" not in s), min_size=1, max_size=20))
def test_uuid5_matches_python(spark, names):
    clean = [n.encode("utf-8", "ignore").decode("utf-8") for n in names]
    df = spark.createDataFrame([(n,) for n in clean], "name string")
    got = [r.id for r in df.select(uuid5(F.col("name")).alias("id")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in clean]
