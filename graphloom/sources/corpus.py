"""The packed corpus: one row per file, ``relative_path string, content binary``.

A corpus is a Parquet table of file paths and raw bytes. Reading it with the
Parquet source keeps every file, unlike Spark's ``binaryFile`` source, which
silently skips empty files and names starting with ``_`` or ``.`` (such as
``__init__.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a packed corpus table, projecting only its two columns."""
    return spark.read.parquet(path).select("relative_path", "content")


def normalized_path(path_col) -> F.Column:
    """The stored path with every backslash turned into '/'; nothing else changes."""
    return F.translate(path_col, "\\", "/")


def normalize_corpus_paths(corpus: DataFrame) -> DataFrame:
    """One row per Python file (path ends in '.py') with a '/'-separated path.

    Empty files, underscore- and dot-prefixed names and rows with null content
    all stay; content is passed through unchanged.
    """
    return corpus.select(
        normalized_path(F.col("relative_path")).alias("relative_path"), "content"
    ).filter(F.col("relative_path").endswith(".py"))
