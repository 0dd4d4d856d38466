"""Reconciling stores with the corpus: right counts, whole stores, and nothing to do the second time."""

from graphloom.plans import reconcile as plans, store
from graphloom.plans.graph import Graph
from graphloom.plans.reconcile import reconcile

AT = "2026-03-01T00:00:00Z"
OLD = {
    "a/same.py": b"x = f(1)\n", "a/edited.py": b"def g(a):\n    return a\n", "a/gone.py": b"y = 2\n",
    "a/broken.py": b"z = 3\n", "a/build/out.py": b"v = 4\n",
}
NEW = {**OLD, "a/edited.py": b"def g(a):\n    return a + h(a)\n", "a/broken.py": b"z = (", "a/new.py": b"w = 5\n", "a/worse.py": b"def"}
del NEW["a/gone.py"]


def test_new_edges_are_worked_out_once_for_the_new_store(spark, monkeypatch, capsys):
    shown = {}

    def write(df, name):
        capsys.readouterr()
        df.explain()
        shown[name] = capsys.readouterr().out
        return df

    monkeypatch.setattr(plans, "materialize", write)
    files = spark.createDataFrame(list(OLD.items()), "relative_path string, content binary")
    graph = Graph.extract(files, at=AT)
    nodes = spark.createDataFrame([], "id string, " + ", ".join(f"{c} string" for c in store.NODE_COLUMNS[1:5]) + ", start_line int, start_column int, end_line int, end_column int, code string, properties map<string,string>, schema_version string, event_time timestamp")
    edges = spark.createDataFrame([], "id string, source_id string, target_id string, type string, callee string, schema_version string, event_time timestamp")
    reconcile(graph, files, nodes, edges, "1.0.0")
    assert shown["reconciled-edges"].count("sha1(") == 1
