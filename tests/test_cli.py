"""The commands: jobs that take (spark, tables_dir), and the ingest of an event log."""

import pytest

from graphloom.__main__ import job_names, main
from graphloom.session import default_root


def test_jobs_are_listed():
    names = job_names()
    for expected in ("corpus_edge_kinds", "ingest_graph_edges", "replay_audit", "callee_counts"):
        assert expected in names
    assert not any(n.startswith("_") for n in names)
    assert "graph" not in names  # takes more than (spark, tables_dir)


def test_options_of_jobs(spark, tables, tmp_path):
    files = [(f"a/m{i}.py", f"v = read{i}()\nrun(v)\n".encode()) for i in range(4)]
    folder = tables(spark, source_files=spark.createDataFrame(files, "relative_path string, content binary"))

    def rows(*arguments):
        out = str(tmp_path / f"out{len(list(tmp_path.iterdir()))}")
        main([arguments[0], folder, "--out", out, *arguments[1:]])
        return spark.read.parquet(out).collect()

    assert {r.file_path for r in rows("dry_run_extraction", "--limit", "2")} == {"a/m0.py", "a/m1.py"}
    assert {r.file_path for r in rows("dry_run_extraction", "--files", "a/m3.py", "a/m1.py", "a/none.py")} == {"a/m3.py", "a/m1.py"}
    flows = rows("trace_data_flows", "--sources", "read1", "read2", "--sinks", "run")
    assert sorted((r.source_name, r.sink_name, r.assignments) for r in flows) == [("read1", "run", 1), ("read2", "run", 1)]
    with pytest.raises(SystemExit):
        main(["category_counts", folder, "--limit", "2"])


def test_a_cluster_needs_a_shared_work_folder():
    assert default_root("file:/home/me/warehouse", "local[4]") == "file:/home/me/warehouse/graphloom-work"
    assert default_root("hdfs://store/warehouse/", "yarn") == "hdfs://store/warehouse/graphloom-work"
    with pytest.raises(ValueError, match="shared storage"):
        default_root("file:/home/me/warehouse", "yarn")
