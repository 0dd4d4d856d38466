"""Byte-level BPE: texts to token ids and back, by a tree of joins.

A text is cut by a split pattern, and each piece is encoded alone. Encodings of two
neighbouring byte strings are joined by encoding anew a window around their border,
which grows until it agrees with the tokens beside it. That is enough: a sequence of
tokens is the encoding of its bytes exactly if each two neighbours are the encoding of
theirs. So a piece is encoded as two halves, each by its own halves, and halves that
are met again are looked up. Decoding concatenates what the tokens stand for.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import flat_bytes, small_batches
from graphloom.session import ship_package

#: Contractions, letters, digits, other signs (each with a space before it), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encodings of each kind that a worker remembers.
REMEMBERED = 100_000
#: Vocabulary files are a few MB and go to every task; a larger file is refused.
VOCABULARY_BYTES = 64 << 20


class Remembered(dict):
    """Up to REMEMBERED results by key. When as many more found no room, it starts afresh."""

    refused = 0

    def keep(self, key, value):
        if len(self) < REMEMBERED:
            self[key] = value
        elif self.refused < REMEMBERED:
            self.refused += 1
        else:
            self.clear()
            self.refused = 0
        return value


class BytePairs:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join([self.tokens[i] for i in sorted(self.tokens)]), np.uint8)
        self.spaced, self.pieces, self.halves, self.windows = (Remembered() for _ in range(4))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A space before another sign always begins a piece, so whole stretches from
        space to space are looked up, and only new ones are split.
        """
        first, *rest = text.split(" ")
        try:
            return self.split_encode(first) + b"".join([self.spaced[part] for part in rest])
        except KeyError:
            pass
        if not all(rest) or any(part[0].isspace() for part in rest):
            return self.split_encode(text)
        out = [self.split_encode(first)]
        for part in rest:
            if (ids := self.spaced.get(part)) is None:
                ids = self.split_encode(" " + part)
                if len(part) <= 64:
                    self.spaced.keep(part, ids)
            out.append(ids)
        return b"".join(out)

    def split_encode(self, text: str) -> bytes:
        out = []
        for piece in self.split(text):
            if (ids := self.pieces.get(piece)) is None:
                ids = array("I", self.piece(piece.encode())).tobytes()
                if len(piece) <= 64:
                    self.pieces.keep(piece, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each id's bytes end."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.table[source + np.arange(len(source))], ends

    def piece(self, text: bytes) -> tuple[int, ...]:
        """The ids of one match of the split pattern; a piece that is a token stays whole."""
        rank = self.ranks.get(text)
        return self.tree(text) if rank is None else (rank,)

    def tree(self, text: bytes) -> tuple[int, ...]:
        if len(text) < 2:
            return (self.ranks[text],) if text else ()
        ids = self.halves.get(text)
        if ids is None:
            middle = len(text) // 2
            ids = self.join(self.tree(text[:middle]), self.tree(text[middle:]))
            if len(text) <= 16:
                self.halves.keep(text, ids)
        return ids

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two byte strings together, from their own."""
        before, after = 1, 1
        while True:
            window = left[-before:] + right[:after]
            ids = self.encoded_anew(window)
            low, high = len(left) - before, after
            if ids == window:
                return left + right
            grow_left = low > 0 and not self.stable(left[low - 1], ids[0])
            grow_right = high < len(right) and not self.stable(ids[-1], right[high])
            if not grow_left and not grow_right:
                return left[:low] + ids + right[high:]
            before = min(len(left), before * 2) if grow_left else before
            after = min(len(right), after * 2) if grow_right else after

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens are the encoding of their bytes."""
        return self.encoded_anew((left, right)) == (left, right)

    def encoded_anew(self, window: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of what the tokens stand for together; short windows are remembered."""
        ids = self.windows.get(window)
        if ids is None:
            ids = self.merge(b"".join([self.tokens[i] for i in window]))
            if len(window) <= 4:
                self.windows.keep(window, ids)
        return ids

    def merge(self, text: bytes) -> tuple[int, ...]:
        """Merges the neighbours of the lowest rank, the leftmost first, until none is in the vocabulary."""
        ranks, size = self.ranks, len(text)
        end = list(range(1, size + 1))
        start_before = list(range(-1, size))
        waiting = []
        for i in range(size - 1):
            rank = ranks.get(text[i : i + 2])
            if rank is not None:
                waiting.append((rank, i, i + 2))
        heapq.heapify(waiting)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            if middle <= start or middle >= stop or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[start], end[middle] = stop, -1
            if stop < size:
                start_before[stop] = start
                rank = ranks.get(text[start : end[stop]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, start, end[stop]))
            if start > 0:
                rank = ranks.get(text[start_before[start] : stop])
                if rank is not None:
                    heapq.heappush(waiting, (rank, start_before[start], stop))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[text[at : end[at]]])
            at = end[at]
        return tuple(ids)


@lru_cache(maxsize=2)
def vocabulary_of(content: bytes) -> BytePairs:
    """One vocabulary a worker process, so that later tasks find what earlier ones remembered."""
    return BytePairs(content)


def shared_vocabulary(spark: SparkSession, rank_file: str):
    """The content of a rank file on the driver, for all tasks."""
    with open(rank_file, "rb") as file:
        content = file.read(VOCABULARY_BYTES + 1)
    if len(content) > VOCABULARY_BYTES:
        raise ValueError(f"{rank_file} is larger than {VOCABULARY_BYTES} bytes: not a vocabulary")
    ship_package(spark)
    return spark.sparkContext.broadcast(content)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with a binary column ``token_ids``: the text's ids, four bytes each, lowest byte first.

    Null and empty texts have no ids (an empty value). Special tokens are ordinary
    text. A column ``token_ids`` in ``docs`` is replaced; all else stays.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, rank_file)
    docs = docs.drop("token_ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary_of(vocabulary.value).encode
        for part in small_batches(batches, "text"):
            ids = [encode(text) if text else b"" for text in part.column("text").to_pylist()]
            yield part.append_column("token_ids", pa.array(ids, pa.binary()))

    return docs.mapInArrow(scan, docs.withColumn("token_ids", F.lit(b"")).schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes that ``token_ids`` stand for."""
    vocabulary = shared_vocabulary(encoded.sparkSession, rank_file)
    encoded = encoded.drop("decoded")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary_of(vocabulary.value).decode
        for part in small_batches(batches, "token_ids"):
            ids, offsets = flat_bytes(part.column("token_ids"))
            data, ends = decode(np.frombuffer(ids.tobytes(), "<u4"))
            bounds = np.concatenate([[0], ends])[offsets // 4].astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield part.append_column("decoded", texts)

    return encoded.mapInArrow(scan, encoded.withColumn("decoded", F.lit(b"")).schema)
