"""Streaming ingest: equal to the batch store, restartable, idempotent, and patient with edges."""

import datetime as dt

from graphloom.plans import events, store
from graphloom.schemas import TOPIC_LOG

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def node(i, code="x"):
    return (
        f'{{"id": "n{i}", "type": "Name", "file_path": "a.py", "code": "{code}", "properties": {{}}, '
        f'"schema_version": "1.0.0", "event_time": "2026-03-02T12:00:00Z"}}'
    )


def edge(i, s, t):
    return f'{{"id": "e{i}", "source_id": "n{s}", "target_id": "n{t}", "type": "AST"}}'


def append_file(spark, folder, rows):
    """Append one Parquet file of (topic, partition, offset, key, value) rows to a topic folder."""
    data = [
        (None if k is None else k.encode(), v.encode(), t, p, o, T0 + dt.timedelta(seconds=o), 0)
        for t, p, o, k, v in rows
    ]
    spark.createDataFrame(data, TOPIC_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_parses_each_message_once(spark):
    plan = events.decoded_events(spark.createDataFrame([], TOPIC_LOG))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
