"""Writers and readers for manifests, reports and topic folders.

CSV is written with a header and RFC 4180 quoting. A null is written as the
two characters backslash-N and an empty string as "", so the two stay apart.
It is read back with a declared schema, so paths holding commas, quotes,
leading spaces, line breaks or non-ASCII letters survive a round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
JSON_READ_OPTIONS = {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("relative_path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("num_lines", T.IntegerType(), True),
    ]
)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a table as a CSV folder with a header (ordered when ``order_by`` is given)."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a table as JSON lines, nulls kept as JSON null."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**JSON_READ_OPTIONS).schema(schema).json(path)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """The four-column manifest as CSV with a header, ordered by relative_path."""
    write_csv(manifest.select(*MANIFEST_SCHEMA.fieldNames()), path, ["relative_path"])


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, MANIFEST_SCHEMA)


def export_report(df: DataFrame, folder: str, name: str) -> list[tuple[str, str, int, str]]:
    """Write one report as CSV and as JSON lines; return (report, format, rows, path) per copy.

    The row count is measured while writing (an ``Observation``), so the report
    is never collected or counted in a separate pass.
    """
    out = []
    for fmt in ("csv", "json"):
        path = f"{folder}/{name}/{fmt}"
        seen = Observation(f"{name}-{fmt}")
        frame = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if fmt == "csv":
            write_csv(frame, path)
        else:
            write_json(frame, path)
        out.append((name, fmt, int(seen.get["rows"]), path))
    return out
