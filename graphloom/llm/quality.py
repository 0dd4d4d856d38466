"""Text quality: a kernel classifier over document statistics, with calibrated scores.

Random Fourier features turn a Gaussian kernel over the statistics into a linear
model. Its ridge weights come from normal equations, whose sums each partition adds
up for itself; isotonic regression then turns the model's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import flat_bytes, row_slices, word_bounds
from graphloom.llm.range_hash import FOLDED_VALUES, RangeHash
from graphloom.session import materialize, ship_package

WAVES, WIDTH, RIDGE, SEED = 256, 3.0, 1e-3, 11
#: Steps between 0 and 1 in which model outputs are counted for calibration.
STEPS = 500


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


NOT_SPACE = _bytes("\t\n\v\f\r ") == 0
SPACE_LIKE = _bytes("\t\n\v\f\r ")
CLASSES = {
    "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _bytes("abcdefghijklmnopqrstuvwxyz"),
    "digit": _bytes("0123456789"),
    "space": SPACE_LIKE,
    "line": _bytes("\n"),
    "stop": _bytes(".,;:?'\"()-"),
    "shout": _bytes("!"),
    "rule": _bytes("|_=/\\<>{}[]"),
    "sign": _bytes("#$%&*+@^~`"),
}
STATISTICS = (*CLASSES, "log_bytes", "word_length", "distinct_words", "repeats_before", "repeats_two_before")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text of a byte array."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    out = np.zeros((rows, len(STATISTICS)))
    filled = np.flatnonzero(size)
    for i, table in enumerate(CLASSES.values()):
        if len(filled):
            out[filled, i] = np.add.reduceat(table[data], offsets[filled], dtype=np.int64) / size[filled]
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words = np.diff(first)
    some = np.maximum(words, 1)
    row_of = np.repeat(np.arange(rows), words)
    hashes = RangeHash(FOLDED_VALUES[data]).of(starts, ends)
    keys = np.sort((row_of.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    i = len(CLASSES)
    out[:, i] = np.log1p(size)
    out[:, i + 1] = np.log1p(np.bincount(row_of, ends - starts, rows) / some)
    out[:, i + 2] = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows) / some
    for lag in (1, 2):
        same = (hashes[lag:] == hashes[:-lag]) & (row_of[lag:] == row_of[:-lag])
        out[:, i + 2 + lag] = np.bincount(row_of[lag:][same], minlength=rows) / some
    return out


@dataclass
class QualityModel:
    """What scoring needs; a few thousand numbers whatever it was fitted on."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    shares: np.ndarray

    @property
    def calibrated(self) -> bool:
        """Whether scores differ at all; without labels for the calibration each is 0.5."""
        return len(self.outputs) > 0

    def waves(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        angles = random.normal(0, 1 / WIDTH, (len(STATISTICS), WAVES))
        shifts = random.uniform(0, 2 * np.pi, WAVES)
        waves = np.sqrt(2 / WAVES) * np.cos((stats - self.mean) / self.spread @ angles + shifts)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.waves(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not self.calibrated:
            return np.full(len(stats), 0.5)
        return np.interp(self.raw(stats), self.outputs, self.shares)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from every row of ``labels`` (doc_id, quality 0 or 1) with a document in ``docs``.

    Three quarters of the labelled documents, by a hash of their id, give the weights,
    the rest the calibration. Rows with a null id or label are passed over; repeated
    rows count as often as they stand there. Without labelled documents every score is 0.5.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, stats in with_statistics(batch):
                values = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), values.cast(pa.list_(pa.float64()))], ["doc_id", "stats"]
                )

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("doc_id IS NOT NULL")
    schema = narrow.select("doc_id", F.array(F.lit(0.0)).alias("stats")).schema
    labels = labels.filter("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = narrow.mapInArrow(scan, schema).join(labels, "doc_id")
    rows = materialize(rows.select("stats", "quality", (F.xxhash64("doc_id") % 4 == 0).alias("calibrates")), "statistics")

    zeros = np.zeros(len(STATISTICS))
    model = QualityModel(zeros, zeros + 1, np.zeros(WAVES + 1), np.zeros(0), np.zeros(0))
    fitted = rows.filter("NOT calibrates").select("stats", "quality")
    total = summed(fitted, lambda x, y: np.vstack([x.sum(0), (x * x).sum(0), np.full(x.shape[1], len(x))]))
    if total is None:
        return model
    count = total[2][0]
    model.mean = total[0] / count
    model.spread = np.sqrt(np.maximum(total[1] / count - model.mean**2, 0)) + 1e-3

    def normal_equations(stats: np.ndarray, quality: np.ndarray) -> np.ndarray:
        waves = model.waves(stats)
        return waves.T @ np.column_stack([waves, quality])

    sums = summed(fitted, normal_equations)
    ridge = RIDGE * count * np.eye(WAVES + 1) / WAVES
    model.weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])

    def counts(stats: np.ndarray, quality: np.ndarray) -> np.ndarray:
        step = np.rint(model.raw(stats) * STEPS).astype(int)
        return np.vstack([np.bincount(step, minlength=STEPS + 1), np.bincount(step, quality, STEPS + 1)])

    counted = summed(rows.filter("calibrates").select("stats", "quality"), counts)
    if counted is not None:
        model.outputs, model.shares = isotonic(*counted)
    return model


def isotonic(counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the shares of positives: outputs and shares to interpolate."""
    blocks: list[list[float]] = []  # rows, positives, first and last step
    for step in np.flatnonzero(counts):
        blocks.append([counts[step], positives[step], step, step])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            rows, positive, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + rows, blocks[-1][1] + positive, blocks[-1][2], last]
    outputs = np.array([step / STEPS for block in blocks for step in block[2:]])
    return outputs, np.repeat([block[1] / block[0] for block in blocks], 2)


def summed(rows: DataFrame, of) -> np.ndarray | None:
    """The sum over all rows of a matrix ``of(stats, quality)``; None without rows.

    Each partition sends its own sum, cut into lines, and each line is summed apart.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                stats = batch.column("stats").flatten().to_numpy().reshape(len(batch), -1)
                part = of(stats, batch.column("quality").to_numpy()).astype(float)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        sums = np.sum(lines.column("sums").to_pylist(), axis=0)
        return pa.table({"line": lines.column("line").slice(0, 1), "sums": pa.array([sums])})

    schema = "line long, sums array<double>"
    lines = rows.mapInArrow(partition, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([row.sums for row in sorted(lines)]) if lines else None


def with_statistics(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    data, offsets = flat_bytes(batch.column("text"))
    for a, b in row_slices(offsets):
        yield batch.slice(a, b - a), statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; only the text counts.

    Null texts score as empty ones. A column of that name is replaced; all else stays.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("quality_score")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, stats in with_statistics(batch):
                yield part.append_column("quality_score", pa.array(model.score(stats)))

    return docs.mapInArrow(scan, docs.withColumn("quality_score", F.lit(0.0)).schema)
