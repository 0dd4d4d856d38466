"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

Two fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of
their eight bytes. An inverted index over byte positions finds the pairs that share
enough of them; their matching bytes are tallied, and the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import whole_groups
from graphloom.llm.components import component_roots
from graphloom.session import materialize, ship_package

HASH_SEED = 42


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id that links reach from the document,
    itself included. Equal fingerprints always link, those of texts without a word
    (null, empty, white space only; fingerprint 0) too. Repeated rows stay repeated,
    and a null doc_id takes part but is never a component_id unless its whole group
    has no other. Other columns are ignored.

    Texts of one fingerprint are folded into one node before any search, and no
    posting list gives out its pairs, only those that pass the distance check.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = materialize(component_roots(linked_fingerprints(nodes, max_distance)), "roots")
    linked = roots.withColumnRenamed("node", "fingerprint").join(nodes, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(groups, "root").select("fingerprint", "group_id")
    nodes = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): a bit is set if over half the shingles' XXH64 values have it set."""
    ship_package(docs.sparkSession)
    schema = docs.select("doc_id").schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, schema.add("fingerprint", "long")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: A-Z in lower case, words between ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1 :] or [len(joined)]
    found = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)])
    bits = np.unpackbits(np.frombuffer(found, np.uint8)).reshape(-1, 64)
    set_bits = 2 * np.count_nonzero(bits, axis=0) > len(bits)
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big")


def indexed_positions(least: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``least`` of the eight positions hold one of them.

    For four or more, three positions a set suffice: with the positions in three
    classes, take the triples inside a class and those with two in a class and one
    in the next (Turan's construction, 20 sets).
    """
    if least < 4:
        return list(combinations(range(8), least))
    kind = [0, 0, 0, 1, 1, 1, 2, 2]

    def taken(triple: tuple[int, ...]) -> bool:
        counts = [sum(kind[p] == k for p in triple) for k in range(3)]
        return 3 in counts or any(counts[k] == 2 and counts[(k + 1) % 3] == 1 for k in range(3))

    return [t for t in combinations(range(8), 3) if taken(t)]


def linked_fingerprints(nodes: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints that differ in at most ``max_distance`` bits."""
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7: beyond, no byte is sure to match")
    least = 8 - max_distance
    keys = []
    for number, positions in enumerate(indexed_positions(least)):
        key = F.lit(number).cast("long")
        for position in positions:
            byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))
            key = F.shiftleft(key, 8).bitwiseOR(byte)
        keys.append(key)
    postings = nodes.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "posting"):
            posting = table.column("posting").to_numpy()
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            at, lag = np.arange(len(prints)), 1
            while len(at := at[at + lag < len(prints)]):
                at = at[posting[at] == posting[at + lag]]
                differ = prints[at] ^ prints[at + lag]
                shared = np.count_nonzero(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1)
                near = at[(shared >= least) & (np.bitwise_count(differ) <= max_distance)]
                if len(near):
                    pair = [pa.array(prints[x].view(np.int64)) for x in (near, near + lag)]
                    yield pa.RecordBatch.from_arrays(pair, ["a", "b"])
                lag += 1

    return (
        postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(compare, "a long, b long")
    )
