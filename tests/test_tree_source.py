"""The directory-tree corpus source keeps every Python file, including the ones binaryFile skips."""

from graphloom.sources.tree import scan_source_files


def test_scan_keeps_odd_files(spark, tmp_path):
    files = {
        "repo/src/__init__.py": b"",
        "repo/src/_private.py": b"x = 1\n",
        "repo/.hidden/mod.py": b"y = 2\n",
        "repo/src/pkg/deep/m.py": b"z = 3\n",
        "top.py": b"t = 0\n",
        "repo/notes.txt": b"not python",
    }
    for rel, data in files.items():
        full = tmp_path / rel
        full.parent.mkdir(parents=True, exist_ok=True)
        full.write_bytes(data)
    rows = {r.relative_path: bytes(r.content) for r in scan_source_files(spark, str(tmp_path)).collect()}
    want = {k: v for k, v in files.items() if k.endswith(".py")}
    assert rows == want
    empty = tmp_path / "nothing"
    empty.mkdir()
    assert scan_source_files(spark, str(empty)).count() == 0


def test_large_folders_are_split(spark, tmp_path):
    want = set()
    for folder, files in {"big": 40, "big/sub": 3, "a/b/c": 2, "a": 1}.items():
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        for i in range(files):
            (tmp_path / folder / f"m{i}.py").write_text("x = 1\n")
            want.add(f"{folder}/m{i}.py")
    for tasks in (1, 3, 100):
        corpus = scan_source_files(spark, str(tmp_path), tasks=tasks, filesPerTask=10)
        paths = [r.relative_path for r in corpus.collect()]
        assert len(paths) == len(want) and set(paths) == want
    assert corpus.rdd.getNumPartitions() == 4 + 1 + 1 + 1
