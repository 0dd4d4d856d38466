"""Text columns of Arrow batches as flat byte arrays, so that numpy works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass takes at most, unless a single text is longer. Its
#: arrays have eight bytes for each of them.
SLICE_BYTES = (1 << 20) - 1


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the n + 1 offsets that bound its rows; null counts as empty."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"" if pa.types.is_binary(column.type) else "", column.type))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if len(column) == 0 or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges [a, b) of at most ``most`` bytes each; a longer row stands alone."""
    a, rows = 0, len(offsets) - 1
    while a < rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1)
        yield a, b
        a = b


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Tables that never split the rows of one key, from batches sorted by ``key``."""
    kept: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        rows += len(batch)
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rows < least_rows or kept[0].column(key)[0].as_py() == keys[-1]:
            continue
        table = pa.Table.from_batches(kept)
        cut = rows - len(batch) + int(np.searchsorted(keys, keys[-1], side="left"))
        if len(kept) > 1 and keys[0] == keys[-1]:
            all_keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(all_keys, keys[-1], side="left"))
        yield table.slice(0, cut)
        kept = table.slice(cut).to_batches()
        rows -= cut
    if kept:
        yield pa.Table.from_batches(kept)


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Letters and digits of ASCII, and every byte of a longer character.
WORD_BYTES = _byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of all words (runs of word bytes within a row), and the first word of each row.

    The last result has one entry more than there are rows: the number of words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    change = inside[1:] != inside[:-1]
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    # A run that goes on over the end of a row is one word on each side.
    inner = offsets[1:-1]
    cut = np.unique(inner[inside[inner] & inside[inner + 1]])
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(starts, offsets)


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds a few MB at most, longer values alone."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        for a, b in row_slices(offsets):
            yield batch.slice(a, b - a)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges [start, stop) joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
