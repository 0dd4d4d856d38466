"""Copied functions, against a comparison of all pairs by renaming."""

import ast

from graphloom.operators.copies import fingerprint
from graphloom.plans.graph import Graph

FUNCTION = '''
def total(items, start=0):
    """Sum."""
    result = start
    for item in items:
        result += item.price
    def add(x):
        return x + result
    return add(len(items))
'''
#: Changes after which a function is still a copy, and after which it isn't.
SAME = [("total", "amount"), ("result", "r"), ("item.", "it."), ("add", "plus"), ("return x + result", "return  (x + result)  # sum"), ("items", "total")]
OTHER = [("price", "cost"), ("len", "sum"), ("start=0", "start=0.0"), ("start=0", "start=False"), ("Sum.", "Total."), ("result = start", "result = items"),
         ("    result = start", "    global result\n    result = start"), ("x + result", "x + item"), ("def total", "async def total"), ("+=", "-=")]


def digest(text):
    return fingerprint(ast.parse(text).body[0])


def test_only_own_names_may_differ():
    renamed = FUNCTION.replace("for item in", "for it in").replace("+= item.", "+= it.")
    assert digest(renamed) == digest(FUNCTION)
    for old, new in SAME[:2] + SAME[3:5]:
        assert digest(FUNCTION.replace(old, new)) == digest(FUNCTION), new
    for old, new in OTHER:
        assert digest(FUNCTION.replace(old, new))[0] != digest(FUNCTION)[0], new
    assert digest(FUNCTION)[1] == sum(1 for _ in ast.walk(ast.parse(FUNCTION).body[0]))
    # Two names that become one are no renaming.
    assert digest("def f(a, b): return a + b")[0] != digest("def f(a, a2): return a + a")[0]


def equal_after_renaming(a, b):
    """Walks two trees side by side and pairs own names one to one."""
    def own(f):
        nodes = list(ast.walk(f))
        names = {n.name for n in nodes if isinstance(n, (ast.FunctionDef, ast.AsyncFunctionDef))} | {n.arg for n in nodes if isinstance(n, ast.arg)}
        names |= {n.id for n in nodes if isinstance(n, ast.Name) and isinstance(n.ctx, ast.Store)}
        return names - {x for n in nodes if isinstance(n, (ast.Global, ast.Nonlocal)) for x in n.names}

    mine, yours, there, back = own(a), own(b), {}, {}

    def same(x, y, name=False):
        if type(x) is not type(y):
            return False
        if isinstance(x, list):
            return len(x) == len(y) and all(map(same, x, y))
        if isinstance(x, ast.AST):
            key = {ast.Name: "id", ast.arg: "arg", ast.FunctionDef: "name", ast.AsyncFunctionDef: "name"}.get(type(x))
            return all(same(getattr(x, f, None), getattr(y, f, None), f == key) for f in x._fields)
        if name and (x in mine or y in yours):
            return x in mine and y in yours and there.setdefault(x, y) == y and back.setdefault(y, x) == x
        return repr(x) == repr(y)

    return same(a, b)


def test_groups_equal_a_comparison_of_all_pairs(spark, data_dir):
    corpus = spark.read.parquet(f"{data_dir}/sf0.001/source_files.parquet")
    extra = [("a/m.py", (FUNCTION + "class K:\n    def same(self): pass\n    def too(me): pass\n").encode()), ("b/n.py", FUNCTION.replace("result", "r").encode())]
    graph = Graph.extract(corpus.unionByName(spark.createDataFrame(extra, corpus.schema)), with_copies=True)
    functions = []
    for row in graph.nodes().filter("type IN ('FunctionDef', 'AsyncFunctionDef')").collect():
        code = row.code.split("\n")
        code[0] = code[0][row.start_column :] if code[0][: row.start_column].strip() == "" and len(code) > 1 else code[0]
        text = "\n".join(code) if row.start_column == 0 else "if 1:\n" + "\n".join([" " * row.start_column + code[0], *code[1:]])
        tree = ast.parse(text).body[0]
        functions.append((row.id, tree if row.start_column == 0 else tree.body[0]))
    want = {}
    for i, f in functions:
        copies = [j for j, g in functions if f is g or equal_after_renaming(f, g)]
        if len(copies) > 1:
            want[i] = (min(copies), len(copies), sum(1 for _ in ast.walk(f)))
    got = {r.id: (r.group_id, r.copies, r.nodes) for r in graph.duplicate_functions().collect()}
    assert len(got) >= 4 and {i: g[:2] for i, g in got.items()} == {i: w[:2] for i, w in want.items()}
    assert got == want
