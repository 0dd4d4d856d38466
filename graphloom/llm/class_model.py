"""Likelihood of texts under a class-based bigram model, as Brown and others described it.

Every word of the training text has a class. The most frequent words find theirs
together, by moving single words between classes as long as that makes the training text
likelier (exchange clustering). Each other word then joins the class that makes the text
likeliest, by the same measure, given the classes next to all its places; words without a
class yet count as one more class there. A word's probability is that of its class after
the class before it, times the word's share of its class.

Counts and classes of frequent words are a bounded table that each task has; those of all
others are joined. Words that the training text lacks are a class of their own, about
which it says only that it is rare.

Words are told apart by 64-bit hashes. A text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import flat_bytes, row_slices, whole_groups, word_bounds
from graphloom.llm.range_hash import FOLDED_VALUES, RangeHash
from graphloom.session import materialize, ship_package

#: Words that find their classes together, and classes besides that of unseen words.
CORE_WORDS, CLASSES, SWEEPS = 500, 32, 10
KINDS = CLASSES + 1
#: Words whose counts and classes every task has (24 bytes each).
FREQUENT_WORDS = 500_000
SMOOTHING = 0.1
END = np.uint64(0xE0D)
NOT_SPACE = np.array([not (byte == 32 or 9 <= byte <= 13) for byte in range(256)])

#: Words without a known class, and the classes before and after them, -1 if not known either.
RARE = "array<struct<word: long, before: int, after: int>>"
RARE_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("before", pa.int32()), ("after", pa.int32())]))


@dataclass
class ClassModel:
    """The model; the table ``classed`` has the count and class of every word."""

    classed: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray  # frequent words in order of their hash, their counts and classes
    word_counts: np.ndarray
    word_classes: np.ndarray
    moves: np.ndarray  # log10 of a class's probability after another
    sizes: np.ndarray  # log10 of a class's smoothed number of tokens


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, ends included, and the n + 1 places that bound each text's."""
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    bounds = first + np.arange(len(first))
    tokens = np.full(bounds[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[bounds[1:] - 1] = False
    tokens[is_word] = RangeHash(FOLDED_VALUES[data]).of(starts, ends)
    return tokens, bounds


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = flat_bytes(batch.column("text"))
    for a, b in row_slices(offsets):
        yield a, b, *token_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def fit_classes(training: DataFrame) -> ClassModel:
    """Learns from every text of ``training``; null texts are empty ones."""
    spark = training.sparkSession
    ship_package(spark)
    texts = training.select(F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = materialize(found, "word-counts")
    core = counts.orderBy(F.desc("count"), "word").limit(CORE_WORDS).toArrow().sort_by("word")
    classed = materialize(_classed_words(texts, core), "word-classes")

    step = F.floor(F.log2("count") * 8)
    groups = classed.groupBy(step.alias("step"), "class").agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens")).collect()
    tokens_of, words_of = np.zeros(KINDS), np.append(np.zeros(CLASSES), 1)
    words_from: dict[int, int] = {}
    for row in groups:
        tokens_of[row["class"]] += row.tokens
        words_of[row["class"]] += row.words
        words_from[row.step] = words_from.get(row.step, 0) + row.words
    steps = sorted(words_from, reverse=True)
    within = [s for s, words in zip(steps, np.cumsum([words_from[s] for s in steps]), strict=True) if words <= FREQUENT_WORDS]
    is_frequent = step >= min(within) if within else F.lit(False)
    frequent = classed.filter(is_frequent | (F.col("word") == int(END))).toArrow()
    words, word_counts, word_classes = (frequent.column(c).to_numpy().astype(np.int64) for c in ("word", "count", "class"))
    if not len(words):  # The end token is always there.
        words, word_counts, word_classes = np.array([END]).view(np.int64), np.array([0]), np.array([CLASSES])
    order = np.argsort(words.view(np.uint64))
    words, word_counts, word_classes = words.view(np.uint64)[order], word_counts[order], word_classes[order]

    moves = _count_moves(texts, classed, words, word_classes)
    moves[CLASSES] = moves.sum(axis=0)  # An unseen word says nothing about the next one.
    moves += SMOOTHING
    return ClassModel(
        classed, sum(r.tokens for r in groups), sum(r.words for r in groups), words, word_counts, word_classes,
        np.log10(moves / moves.sum(axis=1, keepdims=True)), np.log10(tokens_of + SMOOTHING * np.maximum(words_of, 1)),
    )


def _classed_words(texts: DataFrame, core: pa.Table) -> DataFrame:
    """Word, count and class of all words, of which ``core`` has the most frequent ones."""
    words = core.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, size = words[order], len(words) + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, _, tokens, _ in _slices(batch):
                now = find(words, tokens)
                before = np.roll(now, 1)  # the last token is an end, which also stands before the first
                total = total + np.bincount(before * size + now, minlength=size * size)
        if np.any(total):
            lines = np.reshape(total, (size, size))
            yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(list(lines))], ["line", "counts"])

    def add(lines: pa.Table) -> pa.Table:
        sums = np.sum(lines.column("counts").to_pylist(), axis=0)
        return pa.table({"line": lines.column("line").slice(0, 1), "counts": pa.array([sums])})

    pairs = np.zeros((size, size))
    if len(words):
        schema = "line long, counts array<long>"
        for row in texts.mapInArrow(count_pairs, schema).groupBy("line").applyInArrow(add, schema).collect():
            pairs[row.line] = row.counts
    classes = np.append(exchange(pairs[:-1, :-1], CLASSES), CLASSES)
    member = np.eye(KINDS)[classes]
    table = member.T @ pairs @ member

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each class stands after a word, before it (from KINDS on), and the word after itself (last)."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def total() -> pa.RecordBatch:
            found, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            keys, count = np.unique(at * (2 * KINDS + 1) + np.concatenate([s for _, s in held]), return_counts=True)
            held.clear()
            at, side = np.divmod(keys, 2 * KINDS + 1)
            columns = [pa.array(found.view(np.int64)[at]), pa.array(side.astype(np.int32)), pa.array(count)]
            return pa.RecordBatch.from_arrays(columns, ["word", "side", "count"])

        for batch in batches:
            for _, _, tokens, _ in _slices(batch):
                before, kind = np.roll(tokens, 1), classes[find(words, tokens)]
                kind_before = np.roll(kind, 1)
                same = tokens == before
                first, second = (kind_before == CLASSES) & ~same, kind == CLASSES
                sides = np.where(same, 2 * KINDS, KINDS + kind_before)
                held.append((np.append(before[first], tokens[second]), np.append(kind[first], sides[second])))
                if sum(len(w) for w, _ in held) > 2_000_000:
                    yield total()
        if held:
            yield total()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "word"):
            found, at = np.unique(rows.column("word").to_numpy(), return_inverse=True)
            width = 2 * KINDS + 1
            sides = np.bincount(at * width + rows.column("side").to_numpy(), rows.column("count").to_numpy(), len(found) * width)
            after, before, itself = np.split(sides.reshape(-1, width), [KINDS, 2 * KINDS], axis=1)
            count = (before.sum(axis=1) + itself[:, 0]).astype(np.int64)
            best = join_gains(table, after, before, itself).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count), pa.array(best)], ["word", "count", "class"])

    schema = "word long, count long, class int"
    sides = texts.mapInArrow(neighbours, "word long, side int, count long").repartition("word").sortWithinPartitions("word")
    counts = core.column("count").to_numpy()[order] if len(words) else []
    own = [(int(w), int(n), int(c)) for w, n, c in zip(words.view(np.int64), counts, classes[:-1], strict=True)]
    return sides.mapInArrow(choose, schema).unionByName(texts.sparkSession.createDataFrame(own, schema))


def join_gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, itself: np.ndarray) -> np.ndarray:
    """For words of the last class, how much likelier the text gets if one joins each of the others.

    ``table`` has how often each class follows each other. A line of ``after`` and
    ``before`` has how often each class stands next to the word, which itself apart.
    """
    last = len(table) - 1
    rise = lambda n, more: more * np.log(np.maximum(n + more, 1)) + n * np.log1p(more / np.maximum(n, 1))
    own = np.diag(table)[:last]
    gains = rise(own, after[:, :last] + before[:, :last] + itself)
    for pairs, side, other in ((table, after, before), (table.T, before, after)):
        # Most words stand next to few classes; the others add nothing.
        word, kind = np.nonzero(side[:, :last])
        if len(word):
            change = rise(pairs[:last, kind].T, side[word, kind][:, None])
            change[np.arange(len(word)), kind] = 0
            at, first = np.unique(word, return_index=True)
            gains[at] += np.add.reduceat(change, first, axis=0)
        # The word leaves the last class, so its own places there go first.
        gains += rise(pairs[:last, last] - other[:, :last], side[:, last:])
        gains -= rise(pairs.sum(axis=1)[:last], side.sum(axis=1, keepdims=True) + itself)
    return gains


def _count_moves(texts: DataFrame, classed: DataFrame, words: np.ndarray, word_classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other in the texts."""
    kinds = np.append(word_classes, -1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            for _, _, tokens, _ in _slices(batch):
                kind = kinds[find(words, tokens)]
                before = np.roll(kind, 1)
                both = (kind >= 0) & (before >= 0)
                total += np.bincount(before[both] * KINDS + kind[both], minlength=len(total))
                rare = _rare_places(tokens, kind, np.array([0, len(tokens)]))
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.list_(pa.int64())), rare], ["moves", "rare"])
        none = pa.array([[]], RARE_TYPE)
        yield pa.RecordBatch.from_arrays([pa.array([total]), none], ["moves", "rare"])

    scanned = texts.mapInArrow(scan, f"moves array<long>, rare {RARE}").withColumn("row", F.monotonically_increasing_id())
    parts = materialize(scanned, "class-moves")
    known = parts.select(F.posexplode("moves").alias("move", "count"))
    move = F.explode("moves").alias("move")
    joined = _join_rare(parts, classed).select(move).select((F.col("move.before") * KINDS + F.col("move.kind")).alias("move"), F.lit(1).alias("count"))
    moves = np.zeros(KINDS * KINDS)
    for row in known.unionByName(joined).groupBy("move").agg(F.sum("count").alias("total")).collect():
        moves[row.move] = row.total
    return moves.reshape(KINDS, KINDS)


def _rare_places(tokens: np.ndarray, kind: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list for each text of its tokens without a class. The end token has one, so none is the last."""
    at = np.flatnonzero(kind < 0)
    columns = [tokens[at].view(np.int64), np.where(at > 0, kind[at - 1], kind[-1]).astype(np.int32), kind[at + 1].astype(np.int32)]
    items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["word", "before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), items)


def _join_rare(parts: DataFrame, classed: DataFrame) -> DataFrame:
    """For each ``row`` with rare words their counts and classes in order, and all moves from or to one of them."""
    places = parts.select("row", F.posexplode("rare").alias("place", "rare")).select("row", "place", "rare.*")
    item = F.struct("place", "before", "after", F.coalesce("class", F.lit(CLASSES)).alias("kind"), F.coalesce("count", F.lit(0)).alias("count"))
    listed = places.join(classed, "word", "left").groupBy("row").agg(F.sort_array(F.collect_list(item)).alias("found"))
    move = lambda before, kind: F.struct(before.alias("before"), kind.alias("kind"))
    previous = lambda x, i: F.when(x["before"] >= 0, x["before"]).otherwise(F.get("found", i - 1)["kind"])
    to = F.transform("found", lambda x, i: move(previous(x, i), x["kind"]))
    away = F.transform(F.filter("found", lambda x: x["after"] >= 0), lambda x: move(x["kind"], x["after"]))
    return listed.select("row", "found", F.concat(to, away).alias("moves"))


def find(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place of each token among the sorted words, or one past the last."""
    at = np.searchsorted(words, tokens)
    at[(at < len(words)) & (words[np.minimum(at, len(words) - 1)] != tokens)] = len(words)
    return at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts within a few slices at a time, so that few rows are shuffled and little is held."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def total() -> pa.RecordBatch:
        words, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in held]), len(words)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    for batch in batches:
        for _, _, tokens, _ in _slices(batch):
            held.append(np.unique(tokens, return_counts=True))
            if sum(len(words) for words, _ in held) > 1_000_000:
                yield total()
    if held:
        yield total()


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """A class for each word such that no move of one word makes the text likelier, or SWEEPS have passed.

    ``pairs`` has how often each word follows each other. What counts is the sum of
    n log n over class pairs less that over classes before and after.
    """
    size = len(pairs)
    found = np.arange(size) % classes
    member = np.eye(classes)[found]
    table = member.T @ pairs @ member
    gain = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(SWEEPS):
        moved = False
        for word in range(size):
            own = found[word]
            after, before = pairs[word] @ member, pairs[:, word] @ member
            self_pair = pairs[word, word]
            after[own] -= self_pair
            before[own] -= self_pair
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pair
            # What changes if the word joins class g: row g, column g, their crossing and the sums.
            crossing = np.diag(table)
            line = gain(table + after).sum(1) - gain(table).sum(1) - gain(crossing + after) + gain(crossing)
            column = gain(table.T + before).sum(1) - gain(table.T).sum(1) - gain(crossing + before) + gain(crossing)
            corner = gain(crossing + after + before + self_pair) - gain(crossing)
            rows, columns = table.sum(1) + before, table.sum(0) + after  # the word's neighbours stay where they are
            sums = gain(rows + after.sum() + self_pair) - gain(rows) + gain(columns + before.sum() + self_pair) - gain(columns)
            change = line + column + corner - sums
            best = int(change.argmax()) if change.max() > change[own] + 1e-6 else own
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pair
            moved |= best != own
            member[word, own], member[word, best] = 0, 1
            found[word] = best
        if not moved:
            break
    return found


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """For each row of ``docs`` its doc_id, n_tokens, n_known, base_score and score.

    ``n_known`` counts the tokens with a place in the training text, ``score`` is the
    model's log10 probability of the text, ``base_score`` that of single words by their
    smoothed counts. Null and empty texts are their end token. Without training texts
    all tokens are alike. Repeated rows and null ids stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words, moves, sizes = model.words, model.moves, model.sizes
    word_counts = np.append(model.word_counts, 0)
    log_counts = np.append(np.log10(model.word_counts + SMOOTHING), 0)
    kinds = np.append(model.word_classes, -1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, tokens, bounds in _slices(batch):
                at = find(words, tokens)
                kind = kinds[at]
                before = np.roll(kind, 1)
                steps = np.where((kind >= 0) & (before >= 0), moves[before, kind], 0) - np.where(kind >= 0, sizes[kind], 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (log_counts[at], steps, (word_counts[at] > 0).astype(np.int64))]
                columns = [pa.array(np.diff(bounds)), *map(pa.array, sums), _rare_places(tokens, kind, bounds)]
                parts = pa.StructArray.from_arrays(columns, ["n_tokens", "counts", "steps", "known", "rare"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), parts], ["doc_id", "parts"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = f"struct<n_tokens: long, counts: double, steps: double, known: long, rare: {RARE}>"
    schema = texts.drop("text").withColumn("parts", F.lit(None).cast(kind)).schema
    scanned = texts.mapInArrow(scan, schema).select(F.monotonically_increasing_id().alias("row"), "doc_id", "parts.*")
    parts = materialize(scanned, "likelihoods")

    total = lambda items, value: F.aggregate(items, F.lit(0.0), lambda sum_, x: sum_ + value(x))
    flat_moves, all_sizes = F.lit(moves.ravel()), F.lit(sizes)
    rare = _join_rare(parts, model.classed).select(
        "row",
        total("found", lambda x: F.log10(x["count"] + SMOOTHING)).alias("rare_counts"),
        F.size(F.filter("found", lambda x: x["count"] > 0)).alias("rare_known"),
        (
            total("moves", lambda x: F.get(flat_moves, x["before"] * KINDS + x["kind"]))
            - total("found", lambda x: F.get(all_sizes, x["kind"]))
        ).alias("rare_steps"),
    )
    both = parts.drop("rare").join(rare, "row", "left").fillna(0, ["rare_counts", "rare_known", "rare_steps"])
    size = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    counts = F.col("counts") + F.col("rare_counts")
    return both.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        (counts - F.col("n_tokens") * size).alias("base_score"),
        (counts + F.col("steps") + F.col("rare_steps")).alias("score"),
    )
