"""The operators of this subpackage as jobs over a tables folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import archives, byte_pairs, class_model, decontamination, importance, languages, licenses
from graphloom.llm import main_text, passages, quality, simhash, vector_codes, vectors
from graphloom.session import materialize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 4, 4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside a benchmark passage, the items found, and whether they are a twentieth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), 13)
    return found.select(
        "doc_id",
        "passages.n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def fold(folds: int) -> F.Column:
    """The fold of a document: a remainder of the checksum of its id; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: number of token ids, and the digests of the ids and of the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs, rank_file).select("doc_id", "token_ids")
    return byte_pairs.decode_ids(encoded, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three folds of four; ``rejected`` where the lead is narrow."""
    docs = read_table(spark, tables_dir, "documents")
    learned = languages.sample_dictionaries(docs.filter(fold(4) != 2).select("doc_id", "text", "lang"))
    return languages.identify(docs.select("doc_id", "text"), learned).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("language.nearest").alias("lang_pred"),
        "language.score",
        (F.col("language.language") == languages.UNKNOWN).alias("rejected"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three folds of four."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(fold(4) != 2)
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as part of a repeated 400-byte string, and the digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = passages.remove_repeated(docs, 400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("passages.kept")).alias("n_removed"),
        F.size("passages.removed").cast("long").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of nine folds of ten."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = class_model.fit_classes(docs.filter(fold(10) != 0))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        (fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where license phrases stand, and the labels of phrases and notices."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).alias("first_word"),
        F.try_element_at("places", F.lit(-1)).alias("last_word"),
        F.array_join("exact_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is read back from the archives: size and digest of its payload, and how it is kept."""
    packages = archives.write_pages(read_table(spark, tables_dir, "pages"), 1000)
    return archives.read_pages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of links at a cosine of 0.9, its group, and whether it is the one kept."""
    groups = vectors.near_duplicate_groups(read_table(spark, tables_dir, "embeddings"), 0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's code and error, the error of all vectors with its label, and the digest of the codebooks."""
    rows = vector_codes.usable_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = vector_codes.fit_codebooks(rows)
    coded = vector_codes.encode_vectors(rows, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    coded = materialize(coded, "codes")
    sums = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, coded["label"].eqNullSafe(sums["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight and score by its likeness to the benchmark's texts, and the rank of the tenth drawn."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target, percent=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = main_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
