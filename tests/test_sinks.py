"""Report export: CSV with a header and JSON lines both read back to the same rows."""

import datetime as dt

from graphloom.sources import sinks


def test_export_report_round_trip(spark, tmp_path):
    # Made-up report rows with nulls, quotes, commas, non-ASCII text and microsecond times.
    rows = [
        ("a,b.py", 3, None, 1.5, dt.datetime(2026, 3, 2, 12, 0, 0, 123456), True),
        ('q"uote.py', None, "Größe", None, None, False),
        (" lead.py", -1, "", 0.0, dt.datetime(2026, 3, 30, 23, 59, 59), None),
    ]
    schema = "name string, n bigint, note string, ratio double, at timestamp, ok boolean"
    df = spark.createDataFrame(rows, schema)
    written = sinks.export_report(df, str(tmp_path), "demo")
    assert [(r, f, n) for r, f, n, _ in written] == [("demo", "csv", 3), ("demo", "json", 3)]
    for _, fmt, _, path in written:
        back = sinks.read_csv(spark, path, df.schema) if fmt == "csv" else sinks.read_json(spark, path, df.schema)
        got = sorted(back.collect(), key=lambda r: r.name)
        want = sorted(df.collect(), key=lambda r: r.name)
        assert got == want
