"""Classification, manifest and their reports on small invented corpora."""

from pyspark.sql import functions as F

from graphloom.functions.text import decode_text, lf_line_count, splitlines_count
from graphloom.plans import discovery
from graphloom.sources import sinks
from graphloom.sources.corpus import normalize_corpus_paths

PLAIN = b"def f():\n    return 1\n"
CASES = [
    ("any/gen.py", b"# DO NOT EDIT\nx = 1\n", "auto-generated"),
    ("a.py", PLAIN, "source"),
    ("build/generated.py", PLAIN, "auto-generated"),
    ("tests/conftest.py", PLAIN, "setup"),
    ("tests/__init__.py", b"", "setup"),
    ("tests/testing_utils.py", PLAIN, "test"),
    ("examples/x/test_quick.py", PLAIN, "test"),
    ("docs/source/_config.py", PLAIN, "source"),
    ("late/marker.py", b"x = 1\n" * 10 + b"# do not edit\n", "source"),
    ("Build/a.py", PLAIN, "source"),
    ("testing/a.py", PLAIN, "source"),
    ("pkg.egg-info/x.py", PLAIN, "auto-generated"),
    ("dist\\win\\tool.py", PLAIN, "auto-generated"),
    ("Tests/Test_Case.py", PLAIN, "test"),
    ("src/unreadable.py", None, "source"),
]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "relative_path string, content binary")


def test_categories(spark):
    df = corpus(spark, [(p, c) for p, c, _ in CASES])
    got = {r.relative_path: r.category for r in discovery.build_manifest(df).collect()}
    want = {p.replace("\\", "/"): cat for p, _, cat in CASES}
    assert got == want


def test_manifest_sizes_and_lines(spark):
    rows = [
        ("empty.py", b""),
        ("crlf.py", b"a = 1\r\nb = 2\r\n"),
        ("cr.py", b"a = 1\rb = 2"),
        ("tail.py", b"a = 1\nb = 2"),
        ("null.py", None),
    ]
    got = {r.relative_path: (r.size_bytes, r.num_lines) for r in discovery.build_manifest(corpus(spark, rows)).collect()}
    assert got == {
        "empty.py": (0, 0),
        "crlf.py": (14, 2),
        "cr.py": (11, 2),
        "tail.py": (11, 2),
        "null.py": (-1, -1),
    }


def test_text_decoding_drops_invalid_bytes(spark):
    # Made-up file bodies with an invalid byte, a byte-order mark, CRLF and non-ASCII text.
    raw = [b"a\xffb\r\nc", "\ufeffx = '\u00e9'\r".encode(), b"\xc3", None]
    df = spark.createDataFrame([(r,) for r in raw], "content binary")
    got = [r.t for r in df.select(decode_text(F.col("content")).alias("t")).collect()]
    want = [None if r is None else r.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n") for r in raw]
    assert got == want


def test_line_counts_match_python(spark):
    texts = ["", "a", "a\n", "a\n\nb", "a\x0bb\x0cc", "x\x1cy\x1dz\x1e", "p\x85q r ", "\n\n", "tail\x0c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(lf_line_count(F.col("text")).alias("lf"), splitlines_count(F.col("text")).alias("sl")).collect()
    for t, r in zip(texts, rows):
        assert r.sl == len(t.splitlines())
        assert r.lf == t.count("\n") + (1 if t and not t.endswith("\n") else 0)


def test_header_marker_only_in_first_ten_lines(spark):
    rows = [("a.py", b"x\n" * 9 + b"# Auto-Generated\n"), ("b.py", b"x\n" * 10 + b"# autogenerated\n")]
    got = {r.relative_path: r.by_header for r in discovery.flag_generated(corpus(spark, rows)).collect()}
    assert got == {"a.py": True, "b.py": False}


def test_category_counts_lists_empty_categories(spark):
    df = corpus(spark, [("a.py", PLAIN), ("b.py", PLAIN)])
    got = {r.category: r.files for r in discovery.category_counts(discovery.build_manifest(df)).collect()}
    assert got == {"source": 2, "test": 0, "setup": 0, "auto-generated": 0, "total": 2}


def test_summary_and_exclusions(spark):
    df = corpus(spark, [(p, c) for p, c, _ in CASES])
    m = discovery.build_manifest(df)
    ex = discovery.exclusion_summary(m).first()
    assert ex.excluded + ex.source == ex.total == len(CASES)
    summary = discovery.category_summary(m).collect()
    assert [r.num_files for r in summary] == sorted([r.num_files for r in summary], reverse=True)
    assert sum(r.num_files for r in summary) == len(CASES)


def test_select_sources(spark):
    df = corpus(spark, [(p, c) for p, c, _ in CASES])
    m = discovery.build_manifest(df)
    all_sources = [r.relative_path for r in discovery.select_sources(m).collect()]
    first = [r.relative_path for r in discovery.select_sources(m, limit=2).collect()]
    assert sorted(first) == sorted(all_sources)[:2]
    named = [r.relative_path for r in discovery.select_sources(m, files=["tests/conftest.py", "missing.py"]).collect()]
    assert named == ["tests/conftest.py"]


def test_normalize_keeps_odd_files(spark):
    rows = [("_x/__init__.py", b""), (".hidden/a.py", PLAIN), ("w\\in.py", None), ("notes.txt", b"x")]
    got = sorted(r.relative_path for r in normalize_corpus_paths(corpus(spark, rows)).collect())
    assert got == [".hidden/a.py", "_x/__init__.py", "w/in.py"]


def test_manifest_csv_roundtrip(spark, tmp_path):
    paths = ["a,b.py", 'q"uote.py', " lead space.py", "naïve/ünï.py", "line\nbreak.py"]
    df = corpus(spark, [(p, PLAIN) for p in paths] + [("gone.py", None)])
    m = discovery.build_manifest(df)
    sinks.write_manifest(m, str(tmp_path / "m"))
    back = sinks.read_manifest(spark, str(tmp_path / "m"))
    assert sorted(back.collect()) == sorted(m.collect())
    header = next((tmp_path / "m").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "relative_path,size_bytes,category,num_lines"
