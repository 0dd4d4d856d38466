"""Graph extraction on small programs with known node and edge counts."""

import pytest
from pyspark.sql import functions as F

from graphloom.plans.graph import Graph, validated

# Program text, nodes, AST, CFG, DFG and CALL edges.
PROGRAMS = [
    ("def add(a, b):\n    x, y = a, b\n    return x + y\n\nresult = add(1, 2)\n", 33, 32, 17, 2, 0),
    ("\n", 1, 0, 0, 0, 0),
    ("x = x + 1\n", 9, 8, 4, 1, 0),
    ("a < b < c\n", 11, 10, 4, 0, 0),
    ("def f():\n    v = 1\ndef g():\n    return h(v)\n", 15, 14, 8, 1, 1),
    ("@d()\ndef f():\n    o.m()()\n", 13, 12, 7, 0, 3),
]


def corpus(spark, files):
    return spark.createDataFrame([(p, c) for p, c in files], "relative_path string, content binary")


def extract(spark, files, **kw):
    return Graph.extract(corpus(spark, files), at="2026-04-01T00:00:00Z", **kw)


@pytest.fixture(scope="module")
def programs(spark):
    files = [(f"src/p{i}.py", text.encode()) for i, (text, *_) in enumerate(PROGRAMS)]
    return extract(spark, files)


def test_known_counts(programs):
    nodes = {r.file_path: r["count"] for r in programs.nodes().groupBy("file_path").count().collect()}
    kinds = {}
    for r in programs.edges().groupBy("file_path", "type").count().collect():
        kinds[(r.file_path, r.type)] = r["count"]
    for i, (_, n, ast_n, cfg_n, dfg_n, call_n) in enumerate(PROGRAMS):
        path = f"src/p{i}.py"
        assert nodes[path] == n
        got = tuple(kinds.get((path, k), 0) for k in ("AST", "CFG", "DFG", "CALL"))
        assert got == (ast_n, cfg_n, dfg_n, call_n), path


def test_an_edge_hashes_nothing_but_its_own_id(programs, capsys):
    capsys.readouterr()
    programs.edges().explain()
    assert capsys.readouterr().out.count("sha1(") == 1


def test_callees_and_function_sources(programs):
    calls = programs.call_edges().filter(F.col("file_path") == "src/p5.py").collect()
    assert sorted(r.callee for r in calls) == ["", "d", "m"]
    func = programs.nodes().filter((F.col("file_path") == "src/p5.py") & (F.col("type") == "FunctionDef")).first()
    assert {r.source_id for r in calls} == {func.id}


def test_use_links_to_its_own_statement(programs):
    nodes = programs.nodes().filter(F.col("file_path") == "src/p2.py")
    assign = nodes.filter(F.col("type") == "Assign").first()
    dfg = programs.dfg_edges().filter(F.col("file_path") == "src/p2.py").collect()
    assert [r.source_id for r in dfg] == [assign.id]


def test_repeated_segments_get_suffix(programs):
    paths = [r.ast_path for r in programs.nodes().filter((F.col("file_path") == "src/p3.py") & (F.col("type") == "Lt")).collect()]
    assert sorted(p.rsplit("/", 1)[1] for p in paths) == ["Lt@0:0-0:0", "Lt@0:0-0:0#1"]


def test_laws_and_validity(programs):
    assert programs.validate().filter(~F.col("valid")).count() == 0
    stats = {r.file_path: r for r in programs.parse_stats().collect()}
    for r in stats.values():
        assert r.ast == r.nodes - 1
        assert r.edges == r.ast + r.cfg + r.dfg + r.call


def test_properties_and_code(programs):
    rows = programs.nodes().filter(F.col("file_path") == "src/p0.py").collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.type, []).append(r)
    assert by_type["Module"][0].code == "" and by_type["Module"][0].properties == {}
    assert by_type["FunctionDef"][0].properties == {"name": "add"}
    assert sorted(r.properties["value"] for r in by_type["Constant"]) == ["1", "2"]
    assert by_type["FunctionDef"][0].code == "def add(a, b):\n    x, y = a, b\n    return x + y"
    assert {r.code for r in by_type["Call"]} == {"add(1, 2)"}


def test_odd_text(spark):
    files = [
        ("odd/crlf.py", b"x = 1\r\ny = x\r\n"),
        ("odd/invalid.py", b"x = '\xff'\ny = x\n"),
        ("odd/unicode.py", "s = 'é'; t = s\n".encode()),
        ("odd/formfeed.py", b"x = 1\n\x0c\ny = x\n"),
        ("odd/alias.py", b"type X = int\n"),
        ("odd/deep.py", ("x = " + "[" * 90 + "]" * 90 + "\n").encode()),
    ]
    g = extract(spark, files)
    assert g.errors().count() == 0
    nodes = g.nodes()
    t_name = nodes.filter((F.col("file_path") == "odd/unicode.py") & (F.col("type") == "Name") & (F.col("properties")["name"] == "t")).first()
    assert (t_name.start_column, t_name.end_column, t_name.code) == (10, 11, "t")
    alias = nodes.filter(F.col("type") == "TypeAlias").first()
    assert alias.ast_path.endswith("TypeAlias[X]@1:0-1:12") and alias.properties == {"name": "X"}
    meta = {r.file_path: r for r in g.metadata().collect()}
    assert meta["odd/formfeed.py"].num_lines == 4
    deep = nodes.filter(F.col("file_path") == "odd/deep.py").count()
    assert deep == 4 + 2 * 90
    assert g.validate().filter(~F.col("valid")).count() == 0


def test_ids_do_not_depend_on_partitioning(spark):
    files = [(f"src/m{i}.py", f"def f{i}(a):\n    b = a\n    return g(b)\n".encode()) for i in range(12)]
    one = extract(spark, files, persist=False)
    many = Graph.extract(corpus(spark, files).repartition(7), at="2026-04-01T00:00:00Z", persist=False)
    assert sorted(one.edges().collect()) == sorted(many.edges().collect())
    assert sorted(one.nodes().select("id").collect()) == sorted(many.nodes().select("id").collect())


def test_inserted_line_rekeys_positions(spark):
    before = extract(spark, [("a.py", b"x = 1\ny = x\n")], persist=False)
    after = extract(spark, [("a.py", b"# note\nx = 1\ny = x\n")], persist=False)
    ids_before = {r.id for r in before.nodes().collect()}
    ids_after = {r.id for r in after.nodes().collect()}
    assert len(ids_before & ids_after) > 0  # position-less root and contexts of the root keep ids
    assert len(ids_before - ids_after) > 0


def test_damaged_graphs_are_found(spark):
    nodes = spark.createDataFrame([("a", "n1"), ("a", "n2"), ("a", "n2"), ("a", "n2"), ("b", "n1"), ("c", "n3")], "file_path string, id string")
    edges = [
        ("a", "e1", "n1", "n2"), ("a", "e1", "n1", "n2"),  # twice
        ("a", "e2", "n1", "gone"), ("a", "e3", "gone", "n2"), ("a", "e4", "gone", "lost"), ("a", "e5", "gone", "gone"),
        ("b", "e6", "n1", "n2"), ("b", "e6", "n1", "n2"),  # n2 is in another file
    ]
    rows = validated(nodes, spark.createDataFrame(edges, "file_path string, id string, source_id string, target_id string")).collect()
    assert {tuple(r) for r in rows} == {("a", 2, 1, 4, False), ("b", 0, 1, 2, False), ("c", 0, 0, 0, True)}
