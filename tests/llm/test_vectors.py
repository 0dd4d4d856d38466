"""Links and groups of vectors, against all pairs."""

import numpy as np
import pytest

from graphloom.llm import vectors


def made_up_vectors():
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 8))
    near = [(c + pick.normal(size=8) * s).tolist() for c in centres for s in (0.05, 0.2, 0.3) for _ in range(9)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    return near + odd + near[:3] + near[:2] + [[2 * x for x in near[0]], [1.0, 0.0], [2.0, 0.1]]


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block_rows * 8 * 8)
    monkeypatch.setattr(vectors, "PART_ROWS", 10)
    rows = made_up_vectors()
    frame = spark.createDataFrame([(1000 - i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_groups(frame, 0.9).collect()}
    good = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    links = {i: {j for j in good if j != i and near(rows[i], rows[j])} if i in good else set() for i in range(len(rows))}
    for i in range(len(rows)):
        group, new = {i}, {i}
        while new := {k for j in new for k in links[j]} - group:
            group |= new
        assert got[1000 - i] == (len(links[i]), 1000 - max(group))
    assert len(got) == len(rows)


def test_nothing_to_compare(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vectors.near_duplicate_groups(frame).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert vectors.near_duplicate_groups(frame.limit(0)).count() == 0


def test_blocks_fit_memory_and_give_every_core_work():
    assert vectors.rows_of_block(10, 64, 8) == vectors.LEAST_BLOCK_ROWS
    assert vectors.rows_of_block(60_000, 64, 4) == 15_000
    assert vectors.rows_of_block(10**9, 64, 4000) * 64 * 8 == vectors.BLOCK_BYTES
    assert vectors.rows_of_block(10**9, 10**7, 4000) == 1


def test_many_links_are_kept_as_few(spark):
    near = np.random.default_rng(2).random((30, 40)) < 0.04
    rows, columns = np.arange(30), np.arange(30, 70)
    nodes, firsts = vectors.part_stars(near, rows, columns)
    links = [(i, 30 + j) for i, j in zip(*np.nonzero(near), strict=True)]
    group = {n: n for n in range(70)}
    for _ in range(70):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert dict(zip(nodes.tolist(), firsts.tolist(), strict=True)) == {n: group[n] for link in links for n in map(int, link)}
