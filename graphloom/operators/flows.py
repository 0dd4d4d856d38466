"""The way of values through a file: from a call, over assignments, into other calls."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

FLOW_SCHEMA = (
    "file_path string, source_id string, source_name string, source_line int, "
    "sink_id string, sink_name string, sink_line int, assignments int"
)
_ARROW_SCHEMA = pa.schema(
    [(name, pa.int32() if kind == "int" else pa.string()) for name, kind in (c.split(" ") for c in FLOW_SCHEMA.split(", "))]
)
_BATCH_ROWS = 8192


def enclosing(nodes: list[dict]) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """What lies around the calls and reads among ``nodes``, which are in traversal order.

    Returns the calls and assignments around each call, and those around the reads of
    each assignment's names.
    """
    around_call, around_reads = {}, defaultdict(dict)
    open_nodes: list[dict] = []
    for node in nodes:
        while open_nodes and not node["ast_path"].startswith(open_nodes[-1]["ast_path"] + "/"):
            open_nodes.pop()
        around = [outer["id"] for outer in open_nodes]
        if node["definition_id"] is not None:
            around_reads[node["definition_id"]].update(dict.fromkeys(around))
            continue
        if node["callee"] is not None:
            around_call[node["id"]] = around
        open_nodes.append(node)
    return around_call, {definition: list(around) for definition, around in around_reads.items()}


def reached(start: list[str], around_reads: dict[str, list[str]]) -> Iterator[tuple[str, int]]:
    """Every call and assignment that a value in all of ``start`` gets into, with the fewest assignments' reads between."""
    seen, level, reads = set(start), start, 0
    while level:
        yield from ((node, reads) for node in level)
        following = dict.fromkeys(outer for node in level for outer in around_reads.get(node, ()))
        level = [node for node in following if node not in seen]
        seen.update(level)
        reads += 1


def file_flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """applyInArrow body: the calls, assignments and reads of one file in, a row per source and sink out.

    A source is searched from only if its row has ``start``; a sink counts only if it has ``end``.
    """
    nodes = pa.Table.from_batches(batches).sort_by("seq").to_pylist()
    around_call, around_reads = enclosing(nodes)
    calls = {node["id"]: node for node in nodes if node["callee"] is not None}
    rows = []
    for source in calls.values():
        if not source["start"]:
            continue
        for end, reads in reached(around_call[source["id"]], around_reads):
            sink = calls.get(end)
            if sink is None or sink is source or not sink["end"]:
                continue
            rows.append((
                source["file_path"], source["id"], source["callee"], source["start_line"],
                sink["id"], sink["callee"], sink["start_line"], reads,
            ))
            if len(rows) == _BATCH_ROWS:
                yield _batch(rows)
                rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA, strict=True)], schema=_ARROW_SCHEMA)
