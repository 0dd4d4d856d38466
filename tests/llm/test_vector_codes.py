"""Codes and codebooks of vectors, against a comparison with every entry."""

import numpy as np
import pytest

from graphloom.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, length int"


def direct(vectors, parts, entries, rounds):
    whole = np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = [whole[:entries, i].copy() for i in range(parts)]
    nearest = lambda i: ((whole[:, i, None] - books[i]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for i in range(parts):
            chosen = nearest(i).argmin(axis=1)
            for entry in set(chosen.tolist()):
                books[i][entry] = whole[chosen == entry, i].sum(axis=0) // (chosen == entry).sum()
    squares = [nearest(i) for i in range(parts)]
    return np.array(books), [bytes(s[row].argmin() for s in squares) for row in range(len(vectors))], sum(s.min(axis=1) for s in squares)


@pytest.mark.parametrize("deviations", [vector_codes.CELL_DEVIATIONS, 1])
def test_codes_equal_those_of_a_full_search(spark, monkeypatch, deviations):
    monkeypatch.setattr(vector_codes, "CELL_DEVIATIONS", deviations)
    monkeypatch.setattr(vector_codes, "CELLS_KEPT", 20)
    pick = np.random.default_rng(3)
    vectors = np.concatenate([pick.normal(size=(150, 6)) * 0.2, np.round(pick.normal(size=(100, 6)), 1)]).astype(np.float32)
    vectors[200:220] = vectors[:20]
    odd = [None, [], [None] + [0.0] * 5, [float("nan")] * 6, [float("-inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), "old", 1) for i, v in enumerate(vectors)] + [(-i, v, None, None) for i, v in enumerate(odd)]
    usable = vector_codes.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    books = vector_codes.fit_codebooks(usable, 3, 30, 4)
    got = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode_vectors(usable, books).collect()}
    want_books, codes, errors = direct(vectors, 3, 30, 4)
    assert (books == want_books).all()
    assert got == {i: (code, error) for i, (code, error) in enumerate(zip(codes, errors.tolist(), strict=True))}


def test_entries_left_out_are_never_nearest():
    pick = np.random.default_rng(5)
    book = pick.integers(-500, 500, (60, 3))
    low = np.array([-100, 0, 50])
    likely = vector_codes.undominated(book, low, low + 99)
    points = low + pick.integers(0, 100, (2000, 3))
    assert set(((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1).tolist()) <= set(likely.tolist())
    assert len(likely) < 60


def test_few_or_no_vectors_and_ones_that_cannot_be_cut(spark):
    empty = vector_codes.usable_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    books = vector_codes.fit_codebooks(empty)
    assert books.size == 0 and vector_codes.encode_vectors(empty, books).count() == 0
    same = spark.createDataFrame([(1, [0.5] * 4, None, None)] * 3 + [(None, [0.25] * 4, None, None)], SCHEMA)
    books = vector_codes.fit_codebooks(same)
    assert books.shape == (4, 4, 1)
    assert {bytes(r.code) for r in vector_codes.encode_vectors(same, books).collect()} == {b"\0\0\0\0", b"\3\3\3\3"}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit_codebooks(same, parts=3)
