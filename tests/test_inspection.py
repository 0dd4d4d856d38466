"""Complexity of functions and values handed on between calls, against plain walks over the same programs."""

import ast
import random

from graphloom.plans import inspection
from graphloom.plans.inspection import function_metrics, trace_data_flows
from graphloom.plans.graph import Graph

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
BRANCHES = (ast.If, ast.IfExp, ast.For, ast.AsyncFor, ast.While, ast.ExceptHandler, ast.comprehension, ast.match_case)

BRANCHING = '''
@cached(lambda: a or b)
async def outer(a, b=c() if d else e):
    for x in a:
        if x and b and (x or a):
            f(x)
        elif b:
            while x: g(f(x))
    def inner():
        try:
            return [y for y in a if y for z in y]
        except ValueError:
            match a:
                case 1: pass
                case _: h()
    class K:
        def method(self): return (lambda: 1 if a or b or c else k())()
    async for x in a: pass
def plain(): pass
if a or b: f()
'''


def extracted(spark, files):
    corpus = spark.createDataFrame([(p, t.encode()) for p, t in files.items()], "relative_path string, content binary")
    return Graph.extract(corpus, with_code=False)


def counted(text):
    """Per function name: lines, complexity and calls."""
    found = {}

    def visit(node, inside):
        if inside:
            own = found[inside]
            own[1] += isinstance(node, BRANCHES) + (len(node.values) - 1 if isinstance(node, ast.BoolOp) else 0)
            own[2] += isinstance(node, ast.Call)
        if isinstance(node, FUNCTIONS):
            inside = node.name
            found[inside] = [node.end_lineno - node.lineno + 1, 1, 0]
        for child in ast.iter_child_nodes(node):
            visit(child, inside)

    visit(ast.parse(text), None)
    return {name: tuple(counts) for name, counts in found.items()}


def test_metrics_of_functions(spark):
    graph = extracted(spark, {"a/m.py": BRANCHING, "a/empty.py": ""})
    rows = function_metrics(graph).collect()
    got = {r.name: (r.lines, r.complexity, r.calls) for r in rows}
    assert got == counted(BRANCHING) and got["plain"] == (1, 1, 0)
    calls = {r.source_id for r in graph.call_edges().collect()}
    assert {r.id for r in rows if r.calls} == calls


def searched(graph):
    """(source, sink) -> assignments, by applying the rule to all nodes until nothing changes."""
    nodes = graph.node_rows.select("id", "file_path", "ast_path", "callee").collect()
    reads = {r.target_id: r.source_id for r in graph.dfg_edges().collect()}
    below = {n.id: [m.id for m in nodes if m.file_path == n.file_path and m.ast_path.startswith(n.ast_path + "/")] for n in nodes}
    calls = [n.id for n in nodes if n.callee is not None]
    found = {}
    for source in calls:
        steps = {n: 0 for n in below if source in below[n]}
        changed = True
        while changed:
            changed = False
            for n, inner in below.items():
                ways = [steps[reads[m]] + 1 for m in inner if m in reads and reads[m] in steps]
                if ways and min(ways) < steps.get(n, len(nodes)):
                    steps[n], changed = min(ways), True
        found |= {(source, sink): steps[sink] for sink in calls if sink in steps and sink != source}
    return found


def invented_program(pick):
    """Assignments, some of them within functions and conditions, whose values are calls of earlier names."""
    names = ["x", "y", "z", "w"]
    lines = []
    for i in range(14):
        value = f"f{i}({pick.choice(names)}, {pick.choice(['1', 'g(' + pick.choice(names) + ')', pick.choice(names)])})"
        form = pick.choice(["{n} = {v}", "{n}, {m} = {v}", "{n}: int = {v}", "{v}", "if {v}: {n} = {m}", "def h{n}(): {n} = {v}", "o.a = {v}"])
        lines.append(form.format(n=pick.choice(names), m=pick.choice(names), v=value))
    return "\n".join(lines)


def test_flows_equal_a_plain_search(spark, monkeypatch):
    pick = random.Random(5)
    files = {f"a/m{i}.py": invented_program(pick) for i in range(4)}
    files["a/own.py"] = "x = f(x)\nx = f(x)(x)\n"
    graph = extracted(spark, files)
    expected = searched(graph)
    assert max(expected.values()) > 2
    rows = trace_data_flows(graph).collect()
    assert len(rows) == len(expected) and {(r.source_id, r.sink_id): r.assignments for r in rows} == expected
    # Files shared between tasks give the same rows, and names only leave rows out.
    monkeypatch.setattr(inspection, "CALLS_PER_TASK", 3)
    assert sorted(trace_data_flows(graph).collect()) == sorted(rows)
    some = trace_data_flows(graph, sources=["f1", "f2"], sinks=["g", "f9"]).collect()
    assert sorted(some) == sorted(r for r in rows if r.source_name in ("f1", "f2") and r.sink_name in ("g", "f9"))


def test_input_that_reaches_a_command(spark):
    text = "a = input()\nb = a.strip()\nc = 'x'\ndef f():\n    d = [b]\n    system(d, c)\nsystem(c)\n"
    rows = trace_data_flows(extracted(spark, {"a/m.py": text}), ["input"], ["system"]).collect()
    assert [(r.source_line, r.sink_line, r.assignments) for r in rows] == [(1, 6, 3)]
    assert trace_data_flows(extracted(spark, {"a/m.py": "x = 1\n"})).count() == 0
