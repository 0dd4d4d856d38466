"""Scanning a directory tree of Python files into a corpus, on the executors.

``spark.read.format("python_tree").load(root)`` returns one row per ``*.py``
file below ``root`` with its path relative to the root ('/'-separated) and its
raw bytes; empty files and names starting with '_' or '.' are kept, unlike
Spark's ``binaryFile`` source. The driver lists folders from the
root downwards only until there are enough parts for all tasks; each part is
walked and read by an executor, so no file content passes through the driver.
Folders with many files are split. The root must be on storage every executor can read.

Options: ``glob`` (file name pattern, default ``*.py``), ``tasks`` (parts at which the
driver stops listing, default 1000) and ``filesPerTask`` (files of one folder that a
task reads, default 1000).
"""

from __future__ import annotations

import fnmatch
import os
import zlib
from collections import deque
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

CORPUS_SCHEMA = StructType(
    [StructField("relative_path", StringType(), False), StructField("content", BinaryType(), True)]
)


class _Subtree(InputPartition):
    """One task's part: all below a folder, or a share of the files directly in it."""

    def __init__(self, folder: str, share: int | None = None, shares: int = 1) -> None:
        super().__init__((folder, share))
        self.folder = folder
        self.share = share
        self.shares = shares


class _TreeReader(DataSourceReader):
    def __init__(self, root: str, pattern: str, tasks: int, files_per_task: int) -> None:
        self.root = root
        self.pattern = pattern
        self.tasks = tasks
        self.files_per_task = files_per_task

    def partitions(self) -> list[InputPartition]:
        parts, below = [], deque([self.root])
        while below and (not parts or len(parts) + len(below) < self.tasks):
            folder, files = below.popleft(), 0
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir(follow_symlinks=folder == self.root):
                        below.append(entry.path)
                    else:
                        files += fnmatch.fnmatchcase(entry.name, self.pattern)
            shares = -(-files // self.files_per_task)
            parts += [_Subtree(folder, share, shares) for share in range(shares)]
        return parts + [_Subtree(folder) for folder in below] or [_Subtree(self.root)]

    def _files(self, part: _Subtree) -> Iterator[str]:
        for folder, subdirs, names in os.walk(part.folder):
            subdirs.sort()
            for name in sorted(names):
                mine = part.share is None or zlib.crc32(os.fsencode(name)) % part.shares == part.share
                if mine and fnmatch.fnmatchcase(name, self.pattern):
                    yield os.path.join(folder, name)
            if part.share is not None:
                return

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for full in self._files(partition):
            rel = os.path.relpath(full, self.root).replace(os.sep, "/")
            try:
                with open(full, "rb") as fh:
                    content = fh.read()
            except OSError:
                content = None  # unreadable files stay in the corpus with null content
            yield (rel, content)


class PythonTreeSource(DataSource):
    """Data source ``python_tree``: a directory tree read as a corpus table."""

    @classmethod
    def name(cls) -> str:
        return "python_tree"

    def schema(self) -> StructType:
        return CORPUS_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        root = self.options.get("path")
        if not root:
            raise ValueError("python_tree needs a root folder: load(root)")
        return _TreeReader(
            root, self.options.get("glob", "*.py"), int(self.options.get("tasks", 1000)), int(self.options.get("filesPerTask", 1000))
        )


def scan_source_files(spark, root: str, glob: str = "*.py", **options):
    """The corpus below ``root``: relative_path, content (see module docstring)."""
    from graphloom.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PythonTreeSource)
    return spark.read.format("python_tree").options(glob=glob, **options).load(root)
