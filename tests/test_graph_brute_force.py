"""The Spark extraction equals that read off a flat list of nodes, on invented programs and corpus files."""

import os

import pytest
from pyspark.sql import functions as F

from brute_graph import brute_graph
from graphloom.plans.graph import Graph

# Invented programs that exercise scopes, decorators, defaults, lambdas, classes and bindings.
PROGRAMS = {
    "src/scopes.py": "x = 1\ndef f(a=g(x)):\n    y: int = x\n    z = lambda q: h(q)\n    class C:\n        def m(self):\n            return y.k(z)\n    return C\n",
    "src/bind.py": "a, [b, c] = 1, (2, 3)\nd = e = a\nfor i in b: j = i\nwith c as w: pass\nimport os\nk += 1\n(m := 2)\n*s, t = a\nprint(a, b, c, d, e, i, j, w, os, k, m, s, t)\n",
    "src/async.py": "@dec(1)\nasync def run(x):\n    await go(x)\n    return [y for y in x if y]\n",
    "src/match.py": "match p:\n    case [a, *rest]:\n        q = a\n    case {'k': v, **kw}:\n        q = v\n    case Point(x=0) as pt:\n        q = pt\n",
    "src/generic.py": "def first[T](xs: list[T]) -> T:\n    return xs[0]\ntype Pair[K] = tuple[K, K]\n",
}


def compare(spark, files):
    corpus = spark.createDataFrame([(p, t.encode()) for p, t in files.items()], "relative_path string, content binary")
    g = Graph.extract(corpus, files=sorted(files), at="2026-04-01T00:00:00Z")
    got_nodes = {r.id: (r.type, r.ast_path) for r in g.nodes().collect()}
    got_edges = {(r.id, r.source_id, r.target_id, r.type) for r in g.edges().collect()}
    want_nodes, want_edges = {}, set()
    for path, text in files.items():
        n, e = brute_graph(path, text)
        want_nodes.update(n)
        want_edges |= e
    assert got_nodes == want_nodes
    assert got_edges == want_edges


def test_invented_programs(spark):
    compare(spark, PROGRAMS)


def test_corpus_files(spark, data_dir):
    rows = (
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "source_files.parquet"))
        .filter(F.col("content").isNotNull())
        .collect()
    )
    files = {}
    for r in rows:
        path = r.relative_path.replace("\\", "/")
        text = bytes(r.content).decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")
        try:
            compile(text, path, "exec", flags=0x400, dont_inherit=True)
        except SyntaxError:
            continue
        files[path] = text
    if not files:
        pytest.skip("no parseable files")
    compare(spark, files)


def test_callee_counts(spark):
    import ast

    from graphloom.plans.graph import callee_counts

    corpus = spark.createDataFrame([(p, t.encode()) for p, t in PROGRAMS.items()], "relative_path string, content binary")
    got = {r.callee: (r.calls, r.files) for r in callee_counts(Graph.extract(corpus, files=sorted(PROGRAMS), persist=False).call_edges()).collect()}
    want: dict[str, list] = {}
    for path, text in PROGRAMS.items():
        def walk(node, in_func):
            if isinstance(node, ast.Call) and in_func:
                f = node.func
                name = f.id if isinstance(f, ast.Name) else f.attr if isinstance(f, ast.Attribute) else ""
                want.setdefault(name, []).append(path)
            inner = in_func or isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef))
            for child in ast.iter_child_nodes(node):
                walk(child, inner)
        walk(ast.parse(text), False)
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}
