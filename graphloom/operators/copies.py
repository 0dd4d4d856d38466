"""Fingerprints of functions that stay the same when a copy and its own names are renamed."""

from __future__ import annotations

import ast
import hashlib

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)


def own_names(function: ast.AST) -> set[str]:
    """The function's name, and all parameters, inner functions and assigned names in it, unless declared elsewhere's."""
    own, declared = set(), set()
    for node in ast.walk(function):
        if isinstance(node, FUNCTIONS):
            own.add(node.name)
        elif isinstance(node, ast.arg):
            own.add(node.arg)
        elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Store):
            own.add(node.id)
        elif isinstance(node, (ast.Global, ast.Nonlocal)):
            declared.update(node.names)
    return own - declared


def fingerprint(function: ast.AST) -> tuple[str, int]:
    """A digest of the function's tree without positions, and its number of nodes.

    Own names are told by the order in which they first appear, so different ones stay
    different. Everything else counts as it is, constants with their type.
    """
    own = own_names(function)
    numbers: dict[str, int] = {}
    digest, nodes = hashlib.sha256(), 0
    pending: list[object] = [function]
    while pending:
        item = pending.pop()
        if isinstance(item, ast.AST):
            nodes += 1
            digest.update(f"({type(item).__name__}".encode())
            named = "name" if isinstance(item, FUNCTIONS) else "arg" if isinstance(item, ast.arg) else "id" if isinstance(item, ast.Name) else None
            values = [getattr(item, field, None) for field in item._fields]
            if named and getattr(item, named) in own:
                values[item._fields.index(named)] = (numbers.setdefault(getattr(item, named), len(numbers)),)
            pending.extend(reversed(values))
        elif isinstance(item, list):
            digest.update(f"[{len(item)}".encode())
            pending.extend(reversed(item))
        else:  # a name, a constant's value, or the number of an own name as a tuple
            text = f"{type(item).__name__} {item!r}".encode("utf-8", "backslashreplace")
            digest.update(f"={len(text)} ".encode() + text)
    return digest.hexdigest(), nodes
