"""The code property graph of one file, from a flat list of its syntax nodes.

Each kind of edge is read off the list by a rule of its own: neighbours in the list,
a binary search for the latest definition, a climb to the enclosing function.
"""

from __future__ import annotations

import ast
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
NAMED_BY = {ast.Name: "id", ast.Attribute: "attr", ast.arg: "arg"}


def flattened(tree: ast.AST) -> tuple[list[ast.AST], list[int]]:
    """All nodes, parents before children, and the place of each one's parent."""
    nodes, parents, waiting = [], [], [(tree, -1)]
    while waiting:
        node, parent = waiting.pop()
        waiting += [(child, len(nodes)) for child in reversed(list(ast.iter_child_nodes(node)))]
        nodes.append(node)
        parents.append(parent)
    return nodes, parents


def segment(node: ast.AST) -> str:
    name = getattr(node, NAMED_BY.get(type(node), "name"), None)
    name = name.id if isinstance(name, ast.Name) else name
    start = f"{getattr(node, 'lineno', 0)}:{getattr(node, 'col_offset', 0)}"
    end = f"{getattr(node, 'end_lineno', 0)}:{getattr(node, 'end_col_offset', 0)}"
    return type(node).__name__ + (f"[{name}]" if name else "") + f"@{start}-{end}"


def brute_graph(path: str, text: str) -> tuple[dict, set]:
    """(nodes: id -> (type, ast_path), edges: {(id, source, target, type)}) of one file."""
    nodes, parents = flattened(ast.parse(text))
    paths: list[str] = []
    met: Counter = Counter()
    for node, parent in zip(nodes, parents, strict=True):
        own = segment(node)
        repeat = f"#{met[parent, own]}" if met[parent, own] else ""
        met[parent, own] += 1
        paths.append((f"{paths[parent]}/" if parent >= 0 else "") + own + repeat)
    ids = [str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{path}:{p}")) for p in paths]

    def climb(place: int, kinds: tuple) -> int:
        """The nearest place above that is none of ``kinds``."""
        place = parents[place]
        while place >= 0 and isinstance(nodes[place], kinds):
            place = parents[place]
        return place

    pairs = {("AST", parent, i) for i, parent in enumerate(parents) if parent >= 0}
    flow = [i for i, node in enumerate(nodes) if isinstance(node, ast.stmt | ast.expr)]
    pairs |= {("CFG", a, b) for a, b in zip(flow, flow[1:], strict=False)}

    defined = defaultdict(list)
    names = [i for i, node in enumerate(nodes) if isinstance(node, ast.Name)]
    for i in names:
        statement = climb(i, (ast.Tuple, ast.List))
        plain = isinstance(nodes[statement], ast.Assign)
        annotated = isinstance(nodes[statement], ast.AnnAssign) and parents[i] == statement
        if isinstance(nodes[i].ctx, ast.Store) and (plain or annotated):
            defined[nodes[i].id].append(statement)
    for i in names:
        earlier = bisect_left(defined[nodes[i].id], i)
        if isinstance(nodes[i].ctx, ast.Load) and earlier:
            pairs.add(("DFG", defined[nodes[i].id][earlier - 1], i))

    others = tuple({type(node) for node in nodes} - set(FUNCTIONS))
    for i, node in enumerate(nodes):
        if isinstance(node, ast.Call) and (function := climb(i, others)) >= 0:
            pairs.add(("CALL", function, i))

    edges = set()
    for kind, a, b in pairs:
        edge_id = uuid.uuid5(uuid.NAMESPACE_DNS, f"{path}:{ids[a]}->{ids[b]}:{kind}")
        edges.add((str(edge_id), ids[a], ids[b], kind))
    return {i: (type(node).__name__, p) for i, node, p in zip(ids, nodes, paths, strict=True)}, edges
