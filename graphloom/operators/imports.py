"""The imports of Python files, as the paths they may mean."""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pyarrow as pa

IMPORT_SCHEMA = "file_path string, exact boolean, target string, otherwise string"


def wanted_modules(path: str, text: str) -> set[tuple[bool, str, str | None]]:
    """(exact, target, otherwise) for each import anywhere in a file; nothing if it does not parse.

    A target is a '/'-separated module path. It is exact for relative imports, else the
    end of a path. ``otherwise`` is meant where no module has the path of the target, as
    ``from a import b`` may name a module b or something in a.
    """
    try:
        tree = ast.parse(text, filename=path)
    except Exception:  # a file that can't be parsed imports nothing
        return set()
    found: set[tuple[bool, str, str | None]] = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found.update((False, alias.name.replace(".", "/"), None) for alias in node.names)
        elif isinstance(node, ast.ImportFrom):
            parts = node.module.split(".") if node.module else []
            if node.level:
                folder = path.split("/")[: -node.level]
                if len(path.split("/")) <= node.level:
                    continue  # above the corpus
                parts = folder + parts
            start = "/".join(parts)
            found.update((bool(node.level), f"{start}/{alias.name}" if start else alias.name, start or None) for alias in node.names)
    return found


def import_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (file_path, text) in, one row per import out."""
    for batch in batches:
        rows = []
        for path, text in zip(batch.column("file_path"), batch.column("text"), strict=True):
            if text.is_valid:
                rows += [(path.as_py(), *found) for found in sorted(wanted_modules(path.as_py(), text.as_py()), key=str)]
        kinds = [("file_path", pa.string()), ("exact", pa.bool_()), ("target", pa.string()), ("otherwise", pa.string())]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [n for n, _ in kinds])
