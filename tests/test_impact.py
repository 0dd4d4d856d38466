"""Direct and indirect callers, against a search from every function."""

import ast
import random

from graphloom.plans.graph import Graph
from graphloom.plans.impact import change_impact


def searched(files):
    """Per (path, name, line): direct callers, all callers and their files."""
    functions, calls = [], {}
    for path, text in files.items():
        def visit(node, inside, path=path):
            if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
                inside = (path, node.name, node.lineno)
                functions.append(inside)
            if isinstance(node, ast.Call) and inside:
                calls.setdefault(inside, set()).add(getattr(node.func, "id", getattr(node.func, "attr", "")))
            for child in ast.iter_child_nodes(node):
                visit(child, inside)

        visit(ast.parse(text), None)
    repo = lambda f: f[0].split("/")[0]
    callers = {g: {f for f in functions if repo(f) == repo(g) and g[1] in calls.get(f, ())} for g in functions}
    for g in functions:
        reached, new = set(), callers[g]
        while new:
            reached |= new
            new = {f for h in new for f in callers[h]} - reached
        reached.discard(g)
        yield g, (len(callers[g] - {g}), len(reached), len({f[0] for f in reached}))


def test_callers_equal_a_search_from_every_function(spark):
    pick = random.Random(11)
    names = [f"f{i}" for i in range(40)]
    files = {}
    for repo in "ab":
        for i in range(9):
            lines = []
            for _ in range(pick.randrange(1, 12)):
                lines.append(f"def {pick.choice(names)}(x):")
                lines += [f"    {pick.choice(['', 'x.'])}{pick.choice(names + ['print'])}(x)" for _ in range(pick.choice([0, 0, 1, 1, 2]))]
                lines.append("    return x")
            files[f"{repo}/m{i}.py"] = "\n".join(lines) + "\nf1(0)\n"
    # A chain through files, a pair that call each other, and a function that calls only itself.
    files["c/chain.py"] = "".join(f"def s{i}():\n    s{i + 1}()\n" for i in range(12)) + "def s12(): pass\n"
    files["c/pair.py"] = "async def ping(): pong()\ndef pong(): ping()\ndef own(): own()\nclass K:\n    def s3(self): self.s3()\n"
    corpus = spark.createDataFrame([(p, t.encode()) for p, t in files.items()], "relative_path string, content binary")
    graph = Graph.extract(corpus, with_code=False)
    lines = {r.id: r.start_line for r in graph.node_rows.select("id", "start_line").collect()}
    rows = change_impact(graph).collect()
    got = {(r.file_path, r.name, lines[r.id]): (r.direct_callers, r.all_callers, r.files) for r in rows}
    assert len(got) == len(rows) and got == dict(searched(files))


def test_no_functions(spark):
    corpus = spark.createDataFrame([("a/m.py", b"f()\n")], "relative_path string, content binary")
    assert change_impact(Graph.extract(corpus, with_code=False)).count() == 0
