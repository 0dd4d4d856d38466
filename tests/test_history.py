"""Changes per publication and log retention on small invented logs."""

import datetime as dt
import json

from graphloom.plans.history import graph_change_history, retained_messages
from graphloom.schemas import TOPIC_LOG

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def log(spark, rows):
    """Rows: (topic, offset, minute, key, event); an event that is no dict is sent as it is."""
    out = []
    for topic, offset, minute, key, event in rows:
        value = json.dumps(event) if isinstance(event, dict) else event
        out.append((key and key.encode(), value.encode(), topic, 0, offset, T0 + dt.timedelta(minutes=minute), 0))
    return spark.createDataFrame(out, TOPIC_LOG)


def test_changes_between_publications(spark):
    def node(offset, minute, name):
        event = {"id": name, "file_path": "a.py", "event_time": f"2026-03-02T12:{minute:02}:00Z"}
        return ("cpg-nodes", offset, minute, name, event)

    # Made-up messages: "b" is away for one publication, and "a" is sent twice in the first.
    rows = [node(0, 1, "a"), node(1, 1, "a"), node(2, 1, "b"), node(3, 2, "a"), node(4, 2, "c"), node(5, 3, "b"), node(6, 3, "c")]
    meta = {"id": "f", "file_path": "a.py", "sha256": "ab", "event_time": "2026-03-02T12:02:00Z"}
    found = graph_change_history(log(spark, [*rows, ("cpg-metadata", 0, 2, "f", meta)])).orderBy("version").collect()
    got = [(r.version, r.nodes, r.added, r.removed, r.sha256) for r in found]
    assert got == [(1, 2, 2, 0, None), (2, 2, 1, 1, "ab"), (3, 2, 1, 1, None)]


def test_retention(spark):
    # Made-up messages: a compacted topic, one kept for ten minutes, and one without settings.
    raw = log(spark, [
        ("kept", 0, 0, "k", {"id": "k"}), ("kept", 1, 1, "k", {"id": "k"}), ("kept", 2, 2, "k", "{broken"),
        ("kept", 3, 3, None, {"id": "n"}), ("short", 0, 9, "s", "{broken"), ("short", 1, 10, "s", {"id": "s"}),
        ("short", 2, 20, None, {"id": "s"}), ("free", 0, 0, None, "x"),
    ])
    config = spark.createDataFrame([("kept", None), ("short", 600_000), ("empty", None)], "topic string, retention_ms bigint")
    once = retained_messages(raw, config)
    want = [("free", 0), ("kept", 1), ("short", 1), ("short", 2)]
    assert sorted((r.topic, r.offset) for r in once.collect()) == want
    assert once.columns == raw.columns and retained_messages(once, config).count() == len(want)
