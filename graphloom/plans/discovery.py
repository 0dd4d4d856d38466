"""File inventory: generated-file flags, categories, the manifest and its reports.

Every step is a projection or an aggregate over the corpus; the only Python is
the fallback decoder for invalid UTF-8 (see ``functions.text``). Categories,
first match wins:

    auto-generated  a path part is 'build' or 'dist' (case-sensitive) or ends in
                    '.egg-info', or the header holds a generated-file marker
    setup           the lower-cased file name is setup.py, conftest.py or __init__.py
    test            a lower-cased directory part is 'test' or 'tests', or the
                    lower-cased name starts with 'test_'
    source          everything else

Only the relative path is tested, never the folder a corpus was checked out in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.sql_text import CORPUS_CTE as _CORPUS
from graphloom.functions.text import decode_text, header_has_marker, lf_line_count
from graphloom.session import ship_package
from graphloom.sources.corpus import normalized_path

CATEGORIES = ("source", "test", "setup", "auto-generated")
# Directory names and file names the classification rules look for.
GENERATED_DIRS = ("build", "dist")
GENERATED_DIR_SUFFIX = ".egg-info"
SETUP_NAMES = ("setup.py", "conftest.py", "__init__.py")
TEST_DIRS = ("test", "tests")
TEST_PREFIX = "test_"


def with_text(corpus: DataFrame) -> DataFrame:
    """Normalize the path and add the decoded ``text`` column."""
    ship_package(corpus.sparkSession)
    return corpus.select(
        normalized_path(F.col("relative_path")).alias("relative_path"),
        "content",
        decode_text(F.col("content")).alias("text"),
    )


def _path_flags(path: F.Column) -> dict[str, F.Column]:
    parts = F.split(path, "/")
    name = F.lower(F.element_at(parts, -1))
    dirs = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    by_path = F.exists(
        parts, lambda p: p.isin(*GENERATED_DIRS) | p.endswith(GENERATED_DIR_SUFFIX)
    )
    in_test_dir = F.exists(dirs, lambda d: F.lower(d).isin(*TEST_DIRS))
    return {
        "by_path": by_path,
        "is_setup": name.isin(*SETUP_NAMES),
        "is_test": in_test_dir | name.startswith(TEST_PREFIX),
    }


def flag_generated(corpus: DataFrame) -> DataFrame:
    """Per file: generated by path parts, by header marker, or either."""
    texts = with_text(corpus)
    flags = _path_flags(F.col("relative_path"))
    by_header = F.when(F.col("content").isNull(), F.lit(False)).otherwise(
        header_has_marker(F.col("text"))
    )
    return texts.select(
        "relative_path",
        flags["by_path"].alias("by_path"),
        by_header.alias("by_header"),
    ).withColumn("is_generated", F.col("by_path") | F.col("by_header"))


def category_column(path: F.Column, header_marker: F.Column) -> F.Column:
    flags = _path_flags(path)
    return (
        F.when(flags["by_path"] | header_marker, "auto-generated")
        .when(flags["is_setup"], "setup")
        .when(flags["is_test"], "test")
        .otherwise("source")
    )


def classify(texts: DataFrame) -> DataFrame:
    """Add ``category``, ``size_bytes`` and ``num_lines`` to a ``with_text`` frame."""
    marker = F.when(F.col("content").isNull(), F.lit(False)).otherwise(
        header_has_marker(F.col("text"))
    )
    return texts.withColumns(
        {
            "category": category_column(F.col("relative_path"), marker),
            "size_bytes": F.coalesce(F.octet_length("content").cast("bigint"), F.lit(-1).cast("bigint")),
            "num_lines": lf_line_count(F.col("text")),
        }
    )


def build_manifest(corpus: DataFrame) -> DataFrame:
    """The four-column manifest: one row per corpus file."""
    return classify(with_text(corpus)).select(
        "relative_path", "size_bytes", "category", "num_lines"
    )


def category_counts(manifest: DataFrame) -> DataFrame:
    """Files per category, all four categories listed (0 when empty), plus 'total'.

    One partial aggregation with ``count_if`` per category: a single pass with no
    shuffle of rows, only of per-partition counters.
    """
    counts = manifest.agg(
        *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES],
        F.count(F.lit(1)).alias("total"),
    )
    names = list(CATEGORIES) + ["total"]
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("category"), F.col(f"`{n}`").alias("files")) for n in names])
        ).alias("r")
    ).select("r.category", "r.files")
    return stacked


def category_summary(manifest: DataFrame) -> DataFrame:
    """Per category with files: count, bytes, lines and mean lines (1 decimal, half-even)."""
    return (
        manifest.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.sum("num_lines").cast("bigint").alias("total_lines"),
            F.bround(F.avg("num_lines"), 1).alias("avg_lines"),
        )
        .orderBy(F.desc("num_files"), "category")
    )


def exclusion_summary(manifest: DataFrame) -> DataFrame:
    """One row: all files, files excluded per reason, their sum, and what remains."""
    c = F.col("category")
    return manifest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(c == "test").alias("test"),
        F.count_if(c == "setup").alias("setup"),
        F.count_if(c == "auto-generated").alias("auto_generated"),
        F.count_if(c != "source").alias("excluded"),
        F.count_if(c == "source").alias("source"),
    )


def select_sources(manifest: DataFrame, limit: int = 0, files: list[str] | None = None) -> DataFrame:
    """Paths to extract, in binary path order.

    Without ``files``: the 'source' paths, the first ``limit``
    of them when ``limit`` > 0. With ``files``: exactly the distinct listed paths
    that exist, whatever their category, ignoring ``limit``.
    """
    if files is not None:
        wanted = manifest.sparkSession.createDataFrame(
            [(f,) for f in sorted(set(files))], "relative_path string"
        )
        return manifest.select("relative_path").join(wanted, "relative_path", "left_semi").orderBy("relative_path")
    chosen = manifest.filter(F.col("category") == "source").select("relative_path").orderBy("relative_path")
    return chosen.limit(limit) if limit > 0 else chosen


# ---- reference SQL (DuckDB, over the table source_files) ------------------------------

CATEGORY_COUNTS_SQL = f"""
WITH {_CORPUS},
cats(category) AS (VALUES ('source'), ('test'), ('setup'), ('auto-generated'))
SELECT c.category, count(m.relative_path)::BIGINT AS files
FROM cats c LEFT JOIN manifest m ON m.category = c.category GROUP BY c.category
UNION ALL
SELECT 'total', count(*)::BIGINT FROM manifest
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {_CORPUS}
SELECT category, count(*)::BIGINT AS num_files, sum(size_bytes)::BIGINT AS total_bytes,
       sum(num_lines)::BIGINT AS total_lines, round_even(avg(num_lines), 1)::DOUBLE AS avg_lines
FROM manifest GROUP BY category ORDER BY num_files DESC, category
"""

EXCLUSION_SUMMARY_SQL = f"""
WITH {_CORPUS}
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE category = 'test')::BIGINT AS test,
       count(*) FILTER (WHERE category = 'setup')::BIGINT AS setup,
       count(*) FILTER (WHERE category = 'auto-generated')::BIGINT AS auto_generated,
       count(*) FILTER (WHERE category <> 'source')::BIGINT AS excluded,
       count(*) FILTER (WHERE category = 'source')::BIGINT AS source
FROM manifest
"""

FLAG_GENERATED_FILES_SQL = f"""
WITH {_CORPUS}
SELECT relative_path, by_path, by_header, by_path OR by_header AS is_generated FROM flagged
"""

SELECT_SOURCE_FILES_SQL = f"""
WITH {_CORPUS}
SELECT relative_path FROM manifest WHERE category = 'source'
"""

MANIFEST_SQL = f"""
WITH {_CORPUS}
SELECT relative_path, size_bytes, category, num_lines FROM manifest
"""

NORMALIZE_CORPUS_PATHS_SQL = r"""
SELECT replace(relative_path, '\', '/') AS relative_path, content
FROM source_files WHERE ends_with(replace(relative_path, '\', '/'), '.py')
"""
