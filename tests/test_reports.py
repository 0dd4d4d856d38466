"""Reports over corpus and log together, against results worked out in plain Python."""

import datetime as dt
import uuid

from graphloom import jobs
from graphloom.plans.history import retained_messages
from graphloom.schemas import TOPIC_LOG

OLD = {"a/one.py": "def f(x):\n    return g(x)\n", "a/two.py": "y = 1\n"}
NEW = {"a/one.py": "def f(x):\n    return g(x) + 1\n", "a/three.py": "z = [i for i in y]\n"}


def test_verify_topics_checks_every_message(spark, tables):
    at, whole = dt.datetime(2026, 3, 1), b'{"id": "x", "schema_version": "1", "event_time": "t"}'
    rows = [(b"k", whole, "good", p, o, at, 0) for p, o in ((0, 5), (0, 9), (1, 2))]
    rows += [(b"k", whole, "lacking", 0, 0, at, 0), (b"k", b'{"id": "x", "schema_version": "1"}', "lacking", 0, 1, at, 0)]
    rows += [(None, b"no json", "broken", 0, 3, at, 0)]
    config = [("good", 2), ("lacking", 1), ("broken", 1), ("empty", 1)]
    folder = tables(spark, topic_log=spark.createDataFrame(rows, TOPIC_LOG), topic_config=spark.createDataFrame(config, "topic string, partitions int"))
    got = {r.topic: tuple(r)[1:] for r in jobs.verify_topics(spark, folder).collect()}
    assert got == {"good": (7, 13, 6, 3, True), "lacking": (0, 2, 2, 2, False), "broken": (3, 4, 1, 1, True), "empty": (0, 0, 0, 0, True)}


def test_retention_counts_back_from_the_run_time(spark):
    rows = [(b"k", b"{}", "t", 0, day, dt.datetime(2026, 3, day), 0) for day in range(1, 9)]
    log = spark.createDataFrame(rows, TOPIC_LOG)
    config = spark.createDataFrame([("t", 2 * 86_400_000)], "topic string, retention_ms long")
    kept = lambda at: sorted(r.offset for r in retained_messages(log, config, at).collect())
    assert kept(None) == [6, 7, 8] and kept("2026-03-09T12:00:00Z") == [8]
