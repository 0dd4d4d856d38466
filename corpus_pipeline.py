"""From raw documents to training text in five stages, each written before the next one reads it.

Low-quality documents go, of near duplicates one stays, repeated passages are cut out,
documents with benchmark passages go, and what is left is encoded for training.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import byte_pairs, decontamination, passages, quality, simhash
from graphloom.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.7; all where the labels are too few to tell."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    if not model.calibrated:
        return docs
    return quality.score_quality(docs, model).filter("quality_score >= 0.7").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one row: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as an id may be missing or stand twice.
    """
    rows = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    # Structs compare field by field, so rows without an id come last.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("doc_id")
    groups = simhash.near_duplicate_groups(rows.select(key, "text"), 4, 4)
    kept = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of more than 50 words that stand in several places.

    They are looked for as strings of 255 bytes, which so many words have if four letters is
    their mean length. Where a cut falls into a character, the rest of that character goes
    too, as do replacement characters in such a text; documents without a text left go as a
    whole.
    """
    cut = passages.remove_repeated(docs, least_bytes=255, least_words=51, anchor_bytes=100)
    text = F.when(F.size("passages.removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("passages.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    )
    changed = cut.withColumn("text", text).filter("text <> ''").withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), 13)
    return found.filter(~decontamination.contaminated()).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each text, and whether they decode to it."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs.select("doc_id", "text"), rank_file), rank_file)
    whole = (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip")
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", whole)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
