"""Token ids equal those of the tiktoken library, and decoding gives the text back."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import types as T

from graphloom.llm import byte_pairs

ALPHABETS = ["abcdefghilmnorstuw", "a", "ab", "éèçäöüßñ ", "漢字かな٣", "!#*-= \n\t", "0123 ", " \n ", "'st "]


@pytest.fixture(scope="module")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts():
    pick = random.Random(5)
    for i in range(1500):
        letters = pick.choice(ALPHABETS)
        size = pick.choice((1, 3, 12, 40, 300))
        yield letters[0] * size if i % 5 == 0 else "".join(pick.choice(pick.choice(ALPHABETS)) for _ in range(size))


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, rank_file, monkeypatch):
    with open(rank_file, "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rows = [("old", i, t) for i, t in enumerate([None, "", "<|endoftext|>", "a" * 20_000, *texts()])]
    schema = T.StructType([T.StructField(n, t) for n, t in (("token_ids", T.StringType()), ("doc_id", T.LongType()), ("text", T.StringType()))])
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(spark.createDataFrame(rows, schema), rank_file), rank_file).collect()
    assert len(got) == len(rows)
    for row in got:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 5)
    for text in texts():
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_every_token_is_its_own_encoding(rank_file):
    with open(rank_file, "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    assert all(pairs.tree(token) == (rank,) for token, rank in list(pairs.ranks.items())[::7])
