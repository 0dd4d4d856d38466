"""Compression of vectors to short codes: each part of a vector is named by its nearest codebook entry.

The codebooks are found in rounds of assignment and averaging over all vectors. Only
they, of bounded size, pass through the driver; vectors are read in each round and never
moved. A part is not compared with every entry: its coarse grid cell is looked up first.
For a cell met before, the entries are known that can be nearest to some point of the
cell's box. An entry is dominated, and left out, if it is farther from every point of the
box than another entry is at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.session import ship_package

#: Components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 1024
#: Edge of a grid cell, in standard deviations of the codebook's components.
CELL_DEVIATIONS = 4
#: Cells remembered by a task at most; then it starts anew.
CELLS_KEPT = 1 << 16
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be coded, of the commonest length (of equally common ones the greatest).

    Vectors that are null or empty or hold null or non-finite components are left out.
    """
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size(column) == (lengths.length if lengths else 0))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, column: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, position) of whole numbers for the rows of ``usable_vectors``.

    They start as the parts of the vectors with the smallest vec_ids; with fewer vectors
    there are fewer entries. Each round moves every entry to the mean of the parts
    nearest to it, rounded down; ties go to the lower entry, and unused entries stay.
    """
    ship_package(vectors.sparkSession)
    first = vectors.select("vec_id", column).orderBy(F.col("vec_id").asc_nulls_last(), column).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _scaled(np.array([row[column] for row in first], np.float64), parts)
    for _ in range(rounds):
        sums = vectors.select(column).mapInArrow(_part_sums(books), "slot long, total long")
        found = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():
            found.flat[slot] = total
        used = found[..., -1:] > 0
        books = np.where(used, found[..., :-1] // np.maximum(found[..., -1:], 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, a byte for each part, and ``error``, the squared distance to what the code stands for.

    Columns of these names are replaced. The rows must be those of ``usable_vectors``.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.drop("code", "error")
    schema = T.StructType([*vectors.schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [nearest_entries(book) for book in books if book.size]
        for batch in batches:
            codes, errors = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            if len(batch):
                for i, part in enumerate(_components(batch.column(column), len(books))):
                    codes[:, i], distance = nearest[i](part)
                    errors += distance
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(errors)], schema.names)

    return vectors.mapInArrow(encode, schema)


def _scaled(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The vectors as whole numbers, cut into equal parts: (part, vector, position)."""
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of length {vectors.shape[1]} have no {parts} equal parts")
    whole = np.floor(vectors * SCALE)
    if len(whole) and 4 * whole.shape[1] * np.abs(whole).max() ** 2 >= EXACT:
        raise ValueError("components are too large for exact distances")
    return whole.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _components(column: pa.Array, parts: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return _scaled(values.reshape(len(column), -1), parts)


def _part_sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each entry the sums of its parts' components, then their number; ``slot`` counts through all of these."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [nearest_entries(book) for book in books if book.size]
        totals = np.zeros((len(books), books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            for i, part in enumerate(_components(batch.column(0), len(books))):
                entry, _ = nearest[i](part)
                np.add.at(totals[i], entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.flat[slots])], ["slot", "total"])

    return add_up


def nearest_entries(book: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from parts to their nearest entries and squared distances; it remembers the cells it has met."""
    edge = max(1, int(CELL_DEVIATIONS * book.std()))
    corner = book.mean(axis=0).astype(np.int64) - edge // 2
    entries, lengths = book.astype(np.float64), (book.astype(np.float64) ** 2).sum(axis=1)
    known: dict[bytes, np.ndarray] = {}

    def nearest(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, cell_of = np.unique((parts - corner) // edge, axis=0, return_inverse=True)
        order = np.argsort(cell_of.ravel(), kind="stable")
        bounds = np.searchsorted(cell_of.ravel()[order], np.arange(len(cells) + 1))
        found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for i, cell in enumerate(cells):
            likely = known.get(key := cell.tobytes())
            if likely is None:
                if len(known) >= CELLS_KEPT:
                    known.clear()
                low = cell * edge + corner
                likely = known[key] = undominated(book, low, low + edge - 1)
            rows = order[bounds[i] : bounds[i + 1]]
            some = parts[rows].astype(np.float64)
            squares = (some**2).sum(axis=1)[:, None] - 2 * some @ entries[likely].T + lengths[likely]
            best = squares.argmin(axis=1)
            found[rows], distance[rows] = likely[best], squares[np.arange(len(rows)), best]
        return found, distance

    return nearest


def undominated(book: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The entries that may be nearest to a point between the corners ``low`` and ``high``, in order."""
    least = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(book - low), np.abs(book - high)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())
