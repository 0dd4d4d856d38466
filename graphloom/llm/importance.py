"""Importance resampling: draws the documents that look most like a target text collection.

Features are runs of words, hashed to buckets. A bucket's gain is how much likelier it is
in the target than in the documents; a document's weight is its mean gain. Random noise
that depends on the document's id alone turns the weights into a weighted draw without
replacement: the highest scores win.

The winners are found without sorting all documents. Blocks of keys report their median,
the median of these, weighted by block size, splits the keys, and the side without the
last winner is discarded, at least a quarter each time. Only winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.byte_columns import WORD_BYTES, flat_bytes, row_slices, word_bounds
from graphloom.session import materialize, ship_package

#: Keys whose median one block reports.
BLOCK_KEYS = 1 << 20
#: So few remaining keys are sorted at once.
FEW_KEYS = 4096
#: Features longer than this are hashed one by one.
SHORT_BYTES = 64
NO_ID = (1 << 63) - 1


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, buckets: int = 10000,
             most_words: int = 1, seed: int = 2024) -> DataFrame:
    """Every row's doc_id, n_features, weight, score and rank: 1, 2, 3... for those drawn, else null.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down; ties go to the smaller doc_id, rows without one come last, and
    of repeated rows any comes first. Null and empty texts have no features and weigh 0.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, most_words), bucket_counts(target, buckets, most_words))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    chance = (noise.cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    weighed = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _weigher(gains, most_words), T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_features long, weight long").fields])
    )
    scored = materialize(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .withColumn("row", F.monotonically_increasing_id()), "scored",
    )
    # Smaller keys win.
    key = F.struct((-F.col("score")).alias("a"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("b"), F.col("row").alias("c"))
    fit = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    wanted = scored.filter(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = smallest_keys_end(scored.filter(fit).select(key.alias("key")).select("key.*"), wanted)
    drawn = fit & (key <= F.struct(*[F.lit(x).cast("long").alias(n) for n, x in zip("abc", last, strict=True)]))
    ranked = _numbered(scored.filter(drawn).select(*columns, key.alias("key")), "key")
    rest = scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, "rank").unionAll(rest)


def _features(batch: pa.RecordBatch, buckets: int, most_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For some rows at a time: the number of words of each, and the row and bucket of every feature."""
    data, offsets = flat_bytes(batch.column("text"))
    for a, b in row_slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = word_bounds(part, offsets[a : b + 1] - offsets[a], WORD_BYTES)
        sizes = ends - starts + 1
        at = np.cumsum(sizes) - sizes
        # The words in lower case, with one space after each.
        words = np.full(int(sizes.sum()), 32, np.uint8)
        inside = np.arange(len(words)) + np.repeat(starts - at, sizes)
        letters = np.ones(len(words), bool)
        letters[at + sizes - 1] = False
        words[letters] = part[inside[letters]]
        words[(words >= 65) & (words <= 90)] += 32
        n_words = np.diff(first)
        row_of = np.repeat(np.arange(b - a), n_words)
        rows, hashes = [], []
        for n in range(1, most_words + 1):
            begin = np.flatnonzero(row_of[: max(0, len(row_of) - n + 1)] == row_of[n - 1 :])
            rows.append(row_of[begin])
            hashes.append(checksums(words, at[begin], at[begin + n - 1] + sizes[begin + n - 1] - 1))
        yield n_words, np.concatenate(rows), np.concatenate(hashes) % buckets


def _checksum_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CHECKSUM_TABLE = _checksum_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each range of bytes, all ranges at once, byte by byte."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for i in range(min(SHORT_BYTES, int(sizes[0]) if len(sizes) else 0)):
        n = int(np.searchsorted(-sizes, -i))
        crc[:n] = CHECKSUM_TABLE[(crc[:n] ^ data[at[:n] + i]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for i in range(int(np.searchsorted(-sizes, -SHORT_BYTES))):
        crc[i] = zlib.crc32(data[at[i] + SHORT_BYTES : at[i] + sizes[i]], int(crc[i]))
    out = np.empty(len(at), np.int64)
    out[order] = crc
    return out


def bucket_counts(texts: DataFrame, buckets: int, most_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends its sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _features(batch, buckets, most_words):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    ship_package(texts.sparkSession)
    found = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; one is added to all counts."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def _weigher(gains: np.ndarray, most_words: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for n_words, row, bucket in _features(batch, len(gains), most_words):
                n = np.bincount(row, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, row, gains[bucket])
                for column, values in zip(columns, (n_words, n, total // np.maximum(n, 1)), strict=True):
                    column.append(values)
            arrays = [pa.array(np.concatenate(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


Key = tuple[int, int, int]


def smallest_keys_end(keys: DataFrame, wanted: int) -> Key:
    """The ``wanted``-th smallest of distinct keys (a, b, c) of whole numbers, counted from 1."""
    low, high, pivot = None, None, None
    keys = materialize(keys, "keys")
    stored = left = keys.count()
    while left > FEW_KEYS:
        blocks = keys.mapInArrow(_halves(low, high, pivot), "below boolean, n long, a long, b long, c long").collect()
        if pivot is not None:
            below = sum(row.n for row in blocks if row.below)
            if wanted <= below:
                high, left = pivot, below
            else:
                low, left, wanted = pivot, left - below, wanted - below
            blocks = [row for row in blocks if row.below == (high == pivot)]
        pivot = _weighted_median(blocks)
        if left * 8 < stored:
            keys, stored = materialize(keys.filter(_between(low, high)), "keys"), left
    rest = sorted(tuple(row) for row in keys.filter(_between(low, high)).collect())
    return rest[wanted - 1]


def _between(low: Key | None, high: Key | None) -> F.Column:
    """Keys after ``low`` up to ``high``; None sets no bound."""
    key = F.struct("a", "b", "c")
    bound = lambda k: F.struct(*[F.lit(x).cast("long").alias(n) for n, x in zip("abc", k, strict=True)])
    after = F.lit(True) if low is None else key > bound(low)
    return after if high is None else after & (key <= bound(high))


def _weighted_median(blocks: list) -> Key:
    """The first median that, with all smaller ones, stands for half of the keys."""
    half, seen = sum(row.n for row in blocks) / 2, 0
    for row in sorted(blocks, key=lambda row: (row.a, row.b, row.c)):
        seen += row.n
        if seen >= half:
            break
    return row.a, row.b, row.c


def _halves(low: Key | None, high: Key | None, pivot: Key | None):
    """For each block of keys between the bounds: number and median of those up to the pivot, and of those after it."""

    def above(keys: np.ndarray, bound: Key) -> np.ndarray:
        a, b, c = keys
        return (a > bound[0]) | ((a == bound[0]) & ((b > bound[1]) | ((b == bound[1]) & (c > bound[2]))))

    def report(keys: np.ndarray) -> Iterator[tuple]:
        up = np.zeros(keys.shape[1], bool) if pivot is None else above(keys, pivot)
        for below, some in ((True, keys[:, ~up]), (False, keys[:, up])):
            if n := some.shape[1]:
                yield below, n, *some[:, np.lexsort(some[::-1])[(n - 1) // 2]].tolist()

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, []
        for batch in batches:
            keys = np.array([column.to_numpy() for column in batch.columns]).reshape(3, -1)
            if low is not None:
                keys = keys[:, above(keys, low)]
            if high is not None:
                keys = keys[:, ~above(keys, high)]
            held.append(keys)
            size += keys.shape[1]
            if size >= BLOCK_KEYS:
                rows += report(np.concatenate(held, axis=1))
                held, size = [], 0
        if size:
            rows += report(np.concatenate(held, axis=1))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["below", "n", "a", "b", "c"])

    return halve


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their ``rank`` in the order of ``key``, sorted in ranges; ranges are numbered on by their sizes."""
    spread = rows.repartitionByRange(key).sortWithinPartitions(key)
    placed = materialize(spread.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "winners")
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range, so it is small at any size of the input.
    starts = F.broadcast(sizes.select("range", (earlier - F.col("first") + 1).alias("shift")))
    return placed.join(starts, "range").withColumn("rank", F.col("place") + F.col("shift"))
