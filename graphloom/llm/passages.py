"""Repeated passages: strings of a minimum length that occur in more than one place.

Any string of that length holds exactly one *anchor*: the place in it whose
bytes, of a smaller fixed number, have the smallest hash. Two equal strings have equal anchors, at
the same distance from their start. So a text is cut into *stretches*, runs of
neighbouring string starts with one anchor, and only stretches with equal anchor
bytes need to be compared:

- stretches that are equal as a whole are counted, first where they are read;
- the others' texts are sorted by suffix. On their Burrows-Wheeler transform,
  intervals of suffixes with a common prefix are extended backwards, breadth first,
  which finds common prefixes by increasing length. It stops at the minimum length:
  neighbours in the order that have no value by then share that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.byte_columns import flat_bytes, merged, row_slices, small_batches, whole_groups
from graphloom.llm.range_hash import BYTE_VALUES, RangeHash
from graphloom.session import materialize, ship_package

#: Text of which one suffix order is made, in bytes, unless one anchor has more. Sorting
#: takes about a hundred times as much memory.
SORTED_BYTES = 1 << 18
#: Longer texts are read in parts that overlap by a string less one byte.
PART_BYTES = 8 << 20
PLACE_BITS = np.uint64(24)
PLACES = np.uint64((1 << 24) - 1)


def remove_repeated(docs: DataFrame, least_bytes: int = 400, least_words: int = 0, anchor_bytes: int | None = None) -> DataFrame:
    """``docs`` with a column ``passages``: the repeated ranges of each text, and the bytes kept.

    ``removed`` has merged byte ranges [start, stop). They hold every byte covered by a
    string of ``least_bytes`` bytes that also starts elsewhere, in another text or in the
    same one, overlaps included; what counts is the text as given. ``kept`` are the other
    bytes, in order. Passages with fewer than ``least_words`` words (between white space)
    are left in the text. Shorter anchors (``anchor_bytes``, half a string if not given) make fewer and
    longer stretches, of which more must be compared; they change no result. Strings never cross texts. Null and empty texts have no ranges and
    keep nothing. Rows are told apart by doc_id: repeated rows are copies of each other,
    and rows without an id are kept whole. A column ``passages`` in ``docs`` is replaced;
    all else stays.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("passages").withColumn("text", F.col("text").cast("string"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    ranges = repeated_ranges(texts.filter("doc_id IS NOT NULL"), least_bytes, anchor_bytes or least_bytes // 2)
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("passages"))
    kind = "struct<removed: array<struct<start: bigint, stop: bigint>>, kept: binary>"
    schema = docs.withColumn("passages", F.lit(None).cast(kind)).schema
    return docs.join(by_doc, "doc_id", "left").select(*docs.columns, "passages").mapInArrow(_remover(least_bytes, least_words), schema)


def repeated_ranges(texts: DataFrame, least_bytes: int, anchor_bytes: int) -> DataFrame:
    """Ranges (doc_id, start, stop) that together hold every repeated string of (doc_id, text)."""
    key = texts.select("doc_id").schema
    found = materialize(texts.mapInArrow(_reader(least_bytes, anchor_bytes), _with(key, STRETCH)), "stretches")
    anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    judged = (
        found.filter("NOT folded")
        .withColumn("place", F.row_number().over(equal.orderBy(F.desc("known"))))
        .withColumn("copies", F.count(F.lit(1)).over(equal))
        .withColumn("mixed", F.min("stretch").over(anchor) != F.max("stretch").over(anchor))
        .withColumn("known", F.col("known") | (F.col("copies") > 1))
        .filter("known OR mixed")
        .withColumn("compared", F.col("mixed") & (F.col("place") == 1))
        .select("doc_id", "start", "starts", "anchor", "known", "compared")
    )
    judged = materialize(judged, "judged")
    whole = judged.filter("known").select("doc_id", "start", "starts")
    whole = whole.unionAll(found.filter("folded").select("doc_id", "start", "starts"))
    stop = (F.col("start") + F.col("starts") - 1 + least_bytes).alias("stop")

    asked = judged.filter("compared").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "starts", "known")).alias("asked")
    )
    cut = texts.join(asked, "doc_id").mapInArrow(_cutter(least_bytes), _with(key, "anchor long, start long, known boolean, part binary"))
    sorted_apart = cut.repartition("anchor").sortWithinPartitions("anchor")
    compared = sorted_apart.mapInArrow(_comparer(least_bytes), _with(key, "start long, stop long"))
    return whole.select("doc_id", "start", stop).unionAll(compared)


STRETCH = "start long, starts long, anchor long, stretch long, known boolean, folded boolean"


def _with(key: T.StructType, more: str) -> T.StructType:
    return T.StructType([*key.fields, *T.StructType.fromDDL(more).fields])


def _reader(least: int, anchor_bytes: int):
    """Gives the stretches of texts. Of equal ones that it meets together, all but the first are ``folded``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in row_slices(offsets):
                for first in range(int(offsets[a]), int(offsets[b]), PART_BYTES):
                    part = data[first : min(first + PART_BYTES + least - 1, offsets[b])]
                    bounds = np.clip(offsets[a : b + 1] - first, 0, len(part))
                    row, start, starts, anchor, stretch = stretches(part, bounds, least, anchor_bytes)
                    if not len(row):
                        continue
                    order = np.lexsort((stretch, anchor))
                    new = np.append(True, (anchor[order][1:] != anchor[order][:-1]) | (stretch[order][1:] != stretch[order][:-1]))
                    folded = np.empty(len(row), bool)
                    folded[order] = ~new
                    known = np.zeros(len(row), bool)
                    known[order[:-1]] = new[:-1] & ~new[1:]
                    start += first - offsets[a + row]
                    columns = [start, starts, anchor.view(np.int64), stretch.view(np.int64), known, folded]
                    ids = batch.column("doc_id").take(pa.array(a + row))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", *STRETCH_COLUMNS])

    return read


STRETCH_COLUMNS = [field.split()[0] for field in STRETCH.split(", ")]


def stretches(data: np.ndarray, offsets: np.ndarray, least: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, anchor hash and own hash of each stretch of a byte array."""
    starts = len(data) - least + 1
    if starts < 1:
        return tuple(np.zeros(0, kind) for kind in (int, int, int, np.uint64, np.uint64))
    hashes = RangeHash(BYTE_VALUES[data])
    anchors = hashes.of_length(anchor_bytes)
    # Of equal hashes the last place counts, so that a string's anchor depends on the string alone.
    places = PLACES - np.arange(len(anchors), dtype=np.uint64)
    smallest = sliding_minimum((anchors & ~PLACES) | places, least - anchor_bytes + 1)
    anchor_at = (PLACES - (smallest & PLACES)).astype(np.int64)

    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row_of[:starts] == row_of[least - 1 :]
    new = np.append(True, (anchor_at[1:] != anchor_at[:-1]) | (row_of[1:starts] != row_of[: starts - 1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    stop = np.append(first[1:], starts)
    first, stop = first[inside[first]], stop[inside[first]]
    at = anchor_at[first]
    own = hashes.of(first, stop - 1 + least) + (at - first).astype(np.uint64)
    return row_of[first], first, stop - first, anchors[at], own


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from running minima of whole blocks."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def _cutter(least: int):
    """Gives the texts of the stretches that ``asked`` lists."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            asked = batch.column("asked")
            lists = np.diff(asked.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), lists)
            anchor, start, starts, known = asked.flatten().flatten()
            first = offsets[row] + start.to_numpy()
            stop = np.minimum(first + starts.to_numpy() - 1 + least, offsets[row + 1])
            parts = [data[a:b].tobytes() for a, b in zip(first.tolist(), stop.tolist(), strict=True)]
            ids = batch.column("doc_id").take(pa.array(row))
            for i in range(0, len(row), 2000):
                columns = [x[i : i + 2000] for x in (ids, anchor, start, known, pa.array(parts, pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "start", "known", "part"])

    return cut


def _comparer(least: int):
    """Gives the ranges of repeated strings among stretches that come sorted by anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            table = table.combine_chunks()
            anchors = table.column("anchor").to_numpy()
            groups = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
            _, offsets = flat_bytes(table.column("part").combine_chunks())
            for a, b in row_slices(offsets[groups], SORTED_BYTES):
                some = table.slice(groups[a], groups[b] - groups[a])
                data, bounds = flat_bytes(some.column("part").combine_chunks())
                row, first, stop = repeated_in(data, bounds, least)
                wanted = ~some.column("known").to_numpy()[row]
                row, first, stop = row[wanted], first[wanted], stop[wanted]
                start = some.column("start").to_numpy()[row]
                ids = some.column("doc_id").combine_chunks().take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(start + first), pa.array(start + stop)], ["doc_id", "start", "stop"])

    return compare


def repeated_in(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Row, start and stop of the runs of strings of ``least`` bytes that occur twice among the rows."""
    rows = len(offsets) - 1
    # UTF-8 has no byte over 244: after the shift, 1 is free to end each row and 0 to end all.
    ends = offsets[1:] + np.arange(rows)
    text = np.zeros(len(data) + rows + 1, np.uint8)
    letters = np.ones(len(text), bool)
    letters[ends] = letters[-1] = False
    text[letters] = data + np.uint8(2)
    text[ends] = 1
    order = suffix_order(text)
    shared = np.flatnonzero(~told_apart(text, order, least))
    repeated = np.zeros(len(text), bool)
    repeated[order[shared]] = repeated[order[shared - 1]] = True
    at = np.flatnonzero(repeated)
    row = np.searchsorted(ends, at)
    fits = at + least <= ends[row]
    at, row = at[fits], row[fits]
    new = np.append(True, (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]))[: len(at)]
    last = np.append(new[1:], True)[: len(at)]
    begin = offsets[row[new]] + row[new]
    return row[new], at[new] - begin, at[last] - begin + least


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in alphabetical order, by sorting on 8, 16, 32, ... symbols."""
    size = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + size]
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.zeros(size + 1, np.int64)  # the last entry stands for the end of the text
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0)) + 1
    known, open_ = 8, np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):
        starts = order[open_]
        key = (rank[starts] << 32) | rank[np.minimum(starts + known, size)]
        by = np.argsort(key)
        key, starts = key[by], starts[by]
        order[open_] = starts
        new = np.append(True, key[1:] != key[:-1])
        rank[starts] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        open_ = open_[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def told_apart(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in order: whether it shares fewer than ``least`` symbols with the one before."""
    size = len(text)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(size, np.int64)  # where a suffix stands when the symbol before it is added
    extended[by_symbol] = np.arange(size)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, preceding = np.full(size, size), np.full(size, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    found = np.zeros(size + 1, bool)
    found[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(least):
        lengths = high - low
        rows = np.repeat(low - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        # An interval falls into one for each symbol before it, from its first row to its last.
        stop = np.sort(extended[rows[following[rows] >= np.repeat(high, lengths)]]) + 1
        start = np.sort(extended[rows[preceding[rows] < np.repeat(low, lengths)]])
        new = ~found[stop]
        low, high = start[new], stop[new]
        if not len(low):
            break
        found[high] = True
    return found[:size]


def _remover(least: int, least_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, "text"):
            results = []
            for text, ranges in zip(part.column("text"), part.column("passages").to_pylist(), strict=True):
                text = (text.as_py() or "").encode()
                # Runs of neighbouring starts are one passage each; passages that only touch are two.
                runs = merged([(r["start"], min(r["stop"], len(text)) - least + 1) for r in ranges or []])
                whole = [(a, b + least - 1) for a, b in runs]
                removed = merged([(a, b) for a, b in whole if not least_words or len(text[a:b].split()) >= least_words])
                edges = [0, *(edge for pair in removed for edge in pair), len(text)]
                kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                results.append({"removed": removed, "kept": kept})
            yield part.set_column(part.schema.get_field_index("passages"), "passages", pa.array(results, PASSAGES))

    return remove


PASSAGES = pa.struct(
    [("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())]
)
