"""Import layers, against a plain resolution of every name and a search from every file."""

import random

from graphloom.operators.imports import wanted_modules
from graphloom.plans.layers import import_layers


def searched(files):
    module = {f: f.removesuffix(".py").removesuffix("/__init__") for f in files}

    def matches(path, exact, target):
        for other, m in module.items():
            above = m.removesuffix(target).rstrip("/")
            ends = m == target or (not exact and m.endswith("/" + target) and f"{above}/__init__.py" not in files)
            if ends and other.split("/")[0] == path.split("/")[0]:
                yield other

    needs = {}
    for path, text in files.items():
        needs[path] = set()
        for exact, target, otherwise in wanted_modules(path, text):
            needs[path] |= set(matches(path, exact, target)) or set(matches(path, exact, otherwise) if otherwise else ())
        needs[path].discard(path)

    def reached(path):
        seen, new = set(), needs[path]
        while new:
            seen |= new
            new = {n for f in new for n in needs[f]} - seen
        return seen

    below = {f: reached(f) for f in files}
    cycle = {f: {g for g in below[f] if f in below[g]} | {f} for f in files}

    def layer(path):
        outside = {n for f in cycle[path] for n in needs[f]} - cycle[path]
        return 1 + max(map(layer, outside)) if outside else 0

    return {f: (len(needs[f]), layer(f), len(cycle[f])) for f in files}


def test_layers_equal_a_plain_sort(spark):
    pick = random.Random(3)
    folders = ["r/src", "r/src/pkg", "r/src/pkg/sub", "r/tests", "q/pkg"]
    names = ["a", "b", "c", "d", "e"]
    files = {f"{folder}/{name}.py": "" for folder in folders for name in names if pick.random() < 0.8}
    files |= {"r/src/pkg/__init__.py": "from . import a", "r/src/pkg/sub/__init__.py": "", "q/pkg/__init__.py": ""}
    for path in list(files):
        for _ in range(pick.choice([0, 0, 1, 1, 2])):
            name = pick.choice(names)
            files[path] += "\n" + pick.choice([
                f"import {name}", f"import pkg.{name}, os", f"from pkg import {name}", f"from pkg.sub import {name} as x", f"def f():\n    from . import {name}",
                f"from .{name} import thing", "from .. import a, b", f"from pkg.{name} import *", "from .... import b", f"import src.pkg.{name}",
            ])
    files |= {f"z/s{i}.py": f"import s{i + 1}" for i in range(6)} | {"z/s6.py": "import s4\nimport s6"} | {"z/bad.py": "import s1 ("}
    corpus = spark.createDataFrame([(p, t.encode()) for p, t in files.items()] + [("z\\null.py", None)], "relative_path string, content binary")
    got = {r.file_path: (r.imports, r.layer, r.cycle_files) for r in import_layers(corpus).collect()}
    assert got.pop("z/null.py") == (0, 0, 1)
    want = searched(files)
    assert max(w[2] for w in want.values()) > 2 and max(w[1] for w in want.values()) > 3
    assert got == want


def test_no_imports(spark):
    corpus = spark.createDataFrame([("a/m.py", b"x = 1\n")], "relative_path string, content binary")
    assert [tuple(r) for r in import_layers(corpus).collect()] == [("a/m.py", 0, 0, 1)]
    assert import_layers(corpus.limit(0)).count() == 0
