"""Counts and likelihoods against a plain computation; classes on text made of two kinds of words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from graphloom.llm import class_model as m


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), None]


def made_up_texts():
    pick = random.Random(2)
    nouns, verbs = [f"n{i}" for i in range(12)], [f"v{i}" for i in range(12)]
    texts = [None, "", "", "Ab aB", "é É", "long " * 30_000]
    for i in range(300):
        words = [pick.choice(kind) for _ in range(pick.randrange(1, 9)) for kind in (nouns, verbs)]
        texts.append(" ".join([*words, f"rare{i}", f"rare{i // 2}"]))
    return texts


@pytest.mark.parametrize("frequent", [m.FREQUENT_WORDS, 30])
def test_scores_equal_a_plain_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(m, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(m, "CORE_WORDS", 26)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")], "doc_id long, text string, count string")
    model = m.fit_classes(docs.filter("doc_id % 3 > 0"))
    trained = Counter(w for i, t in enumerate([*texts, texts[5]]) if (5 if i == len(texts) else i) % 3 for w in tokens_of(t))
    total, distinct = sum(trained.values()), len(trained)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = m.score_texts(docs, model).collect()
    assert len(rows) == len(texts) + 1 and sum(r.doc_id == 5 for r in rows) == 2
    for row in rows:
        tokens = tokens_of(texts[row.doc_id or 0])
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in trained for w in tokens))
        base = sum(math.log10((trained[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert row.base_score == pytest.approx(base) and row.score < 0
    held = [r for r in rows if r.doc_id and r.doc_id > 5 and r.doc_id % 3 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # order helps


def test_probabilities_of_all_next_words_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(m, "CORE_WORDS", 5)
    words = ["a", "b", "c", "d", "e", "f", "g"]
    docs = spark.createDataFrame([(0, "a b a b c d e f g a c"), (1, "b a")], "doc_id long, text string")
    model = m.fit_classes(docs)
    first = {r.doc_id: r.score for r in m.score_texts(spark.createDataFrame([(i, w) for i, w in enumerate([*words, ""])], "doc_id long, text string"), model).collect()}
    assert all(score < 0 for score in first.values())
    np.testing.assert_allclose((10.0**model.moves).sum(axis=1), 1)


def test_words_beyond_the_most_frequent_have_classes_too(spark, monkeypatch):
    pick = random.Random(4)
    common = [[f"{kind}{i}" for i in range(300)] for kind in "nv"]
    seldom = [[f"{kind}{i}" for i in range(300, 340)] for kind in "nv"]
    texts = []
    for i in range(3000):
        words = [pick.choice(kind) for _ in range(10) for kind in common]
        at = pick.randrange(10) * 2
        texts.append(" ".join([*words[:at], seldom[0][i % 40], seldom[1][i // 40 % 40], *words[at + 2 :]]))
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The same words in both orders, none next to another one in the training text.
    asked = [" ".join(w for i in range(0, 40, 2) for w in (seldom[0][i], seldom[1][39 - i])), " ".join(seldom[0][::2] + seldom[1][1::2])]
    asked += ["n300 unseen v301 v302", "unseen unseen"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = []
    for frequent in (m.FREQUENT_WORDS, 30):
        monkeypatch.setattr(m, "FREQUENT_WORDS", frequent)
        scores.append({r.doc_id: r.score for r in m.score_texts(docs, m.fit_classes(training)).collect()})
    assert scores[0][0] > scores[0][1] + 10
    assert scores[0] == pytest.approx(scores[1])  # wherever the counts and classes are kept


def test_joining_a_class_gains_what_the_text_gains():
    pick = np.random.default_rng(1)
    pairs = pick.poisson(pick.gamma(0.3, 3, (60, 60))).astype(float)
    classes, words = np.append(np.arange(50) % 5, np.full(10, 5)), np.arange(50, 60)

    def likelihood(classes):
        table = np.eye(6)[classes].T @ pairs @ np.eye(6)[classes]
        return sum((n * np.log(np.maximum(n, 1))).sum() * sign for n, sign in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    member, itself = np.eye(6)[classes], np.diag(pairs)[words][:, None]
    others = pairs - np.diag(np.diag(pairs))
    got = m.join_gains(member.T @ pairs @ member, others[words] @ member, others[:, words].T @ member, itself)
    want = np.array([[likelihood(np.where(np.arange(60) == word, kind, classes)) for kind in range(5)] for word in words])
    np.testing.assert_allclose(got - got[:, :1], want - want[:, :1], atol=1e-6)


def test_exchange_separates_words_that_alternate():
    pairs = np.zeros((9, 9))
    pairs[:5, 5:] = np.arange(1, 21).reshape(5, 4)
    pairs[5:, :5] = np.arange(5, 25).reshape(4, 5)
    classes = m.exchange(pairs, 2)
    assert len(set(classes[:5])) == len(set(classes[5:])) == 1 and classes[0] != classes[5]


def test_no_training_texts_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = m.fit_classes(docs.limit(0))
    assert [r.base_score for r in m.score_texts(docs, model).collect()] == [0, 0]
    assert m.score_texts(docs.limit(0), m.fit_classes(docs)).count() == 0
