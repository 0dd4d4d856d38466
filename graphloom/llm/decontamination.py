"""Benchmark decontamination: which words of a document stand in a passage of a test set.

The test set's windows of consecutive words are small (checked) and go to every task
as a hash set; the documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.byte_columns import WORD_BYTES, flat_bytes, merged, row_slices, word_bounds
from graphloom.llm.range_hash import FOLDED_VALUES, RangeHash
from graphloom.session import ship_package

#: Bytes of test-set text in one hash set. A larger test set is searched for in several steps.
SET_BYTES = 16 << 20
FILTER_BITS = 22

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with a column ``passages``: n_words, hits and items of each text.

    ``hits`` are the merged ranges [start, stop) of word positions that stand in some
    occurrence of a window, ``items`` the distinct item_ids with an occurring window,
    sorted as strings. A window is ``window`` consecutive words of an item; a shorter
    item with a word is one window. Words are runs of ASCII letters and digits and of
    all characters beyond ASCII, with A-Z in lower case. Null and empty texts have no
    words. Windows of items without an id count as hits and name no item. A column
    ``passages`` in ``docs`` is replaced; all other columns and rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("passages")
    source = F.struct(F.lit(None).cast(FOUND).alias("passages"), F.col("text").cast("string").alias("text"))
    found = docs.withColumn("passages", source)
    for windows in window_sets(benchmark, window):
        found = _search(found, spark.sparkContext.broadcast(windows))
    return found.withColumn("passages", F.col("passages.passages"))


def window_sets(benchmark: DataFrame, window: int) -> Iterator[dict[int, dict[bytes, list[str]]]]:
    """By number of words: each window's text and its items, for at most SET_BYTES of item texts at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    found: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
    held, given = 0, False
    for item_id, text in items.toLocalIterator():
        data = np.frombuffer(bytes(text or b""), np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), WORD_BYTES)
        words = [bytes(text[a:b]).lower() for a, b in zip(starts, ends, strict=True)]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners = found[size].setdefault(b" ".join(words[i : i + size]), [])
            if item_id is not None and item_id not in owners:
                owners.append(item_id)
        held += len(data)
        if held >= SET_BYTES:
            yield dict(found)
            found, held, given = defaultdict(dict), 0, True
    if found or not given:
        yield dict(found)


def _search(docs: DataFrame, shared) -> DataFrame:
    """Adds what one set of windows finds to the results in ``passages``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [(n, _filter(texts), texts) for n, texts in shared.value.items()]
        for batch in batches:
            column = batch.column("passages")
            texts, before = column.field("text"), column.field("passages")
            data, offsets = flat_bytes(texts)
            for a, b in row_slices(offsets):
                found = _found(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], sets)
                for row, old in zip(found, before.slice(a, b - a).to_pylist(), strict=True):
                    if old and old["hits"]:
                        row["hits"] = merged(row["hits"] + [(x["start"], x["stop"]) for x in old["hits"]])
                        row["items"] = sorted({*row["items"], *old["items"]})
                results = pa.StructArray.from_arrays([pa.array(found, before.type), texts.slice(a, b - a)], fields=list(column.type))
                part = batch.slice(a, b - a)
                yield part.set_column(part.schema.get_field_index("passages"), "passages", results)

    return docs.mapInArrow(scan, docs.schema)


def _filter(texts: dict[bytes, list[str]]) -> np.ndarray:
    """A bit for each hash prefix that a window has."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), WORD_BYTES)
        words = RangeHash(RangeHash(FOLDED_VALUES[data]).of(starts, ends))
        bits[words.of_length(len(starts)) >> np.uint64(64 - FILTER_BITS)] = True
    return bits


def _found(data: np.ndarray, offsets: np.ndarray, sets: list) -> list[dict]:
    starts, ends, first = word_bounds(data, offsets, WORD_BYTES)
    words = RangeHash(RangeHash(FOLDED_VALUES[data]).of(starts, ends))
    rows = [{"n_words": n, "hits": [], "items": set()} for n in np.diff(first).tolist()]
    for size, bits, texts in sets:
        likely = np.flatnonzero(bits[words.of_length(size) >> np.uint64(64 - FILTER_BITS)])
        row_of = np.searchsorted(first, likely, side="right") - 1
        whole = likely + size <= first[row_of + 1]
        for word, row in zip(likely[whole].tolist(), row_of[whole].tolist(), strict=True):
            places = zip(starts[word : word + size].tolist(), ends[word : word + size].tolist(), strict=True)
            owners = texts.get(b" ".join([data[a:b].tobytes().lower() for a, b in places]))
            if owners is not None:
                rows[row]["hits"].append((word - int(first[row]), word - int(first[row]) + size))
                rows[row]["items"].update(owners)
    for row in rows:
        row["hits"], row["items"] = merged(row["hits"]), sorted(row["items"])
    return rows


def hit_words() -> F.Column:
    """How many words the ranges in ``passages`` hold."""
    return F.aggregate("passages.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["stop"] - hit["start"])


def contaminated(words_per_hit: int = 20) -> F.Column:
    """True where some word is hit, and at least one word in ``words_per_hit``."""
    return (hit_words() > 0) & (hit_words() * words_per_hit >= F.col("passages.n_words"))
