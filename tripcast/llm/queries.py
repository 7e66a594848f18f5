"""Each corpus operator applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (
    bpe,
    byte_repeats,
    decontaminate,
    line_repeats,
    main_text,
    mtree,
    phrases,
    quality,
    simhash,
    token_counts,
    word_repeats,
)
from tripcast.llm.common import read_corpus


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier in the corpus."""
    docs = read_corpus(spark, folder, "documents")
    return word_repeats.remove_repeated_words(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without any string of 400 bytes that occurs more than once in the corpus."""
    docs = read_corpus(spark, folder, "documents")
    return byte_repeats.remove_repeated_bytes(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.read_vocabulary(path)
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          bpe.ids_digest("ids").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_corpus(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus, give or take one word."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return line_repeats.remove_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and how much of it."""
    found = decontaminate.find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_corpus(spark, folder, "embeddings")
    return mtree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


ACCEPTED_SCORE = 0.3


def held_out() -> Column:
    """Marks the fifth of the documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.Model:
    """A quality model fitted on labelled documents outside the held-out fifth."""
    return quality.train(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return quality.score(docs, quality_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


TOKEN_LIMIT = 1024


def document_token_counts(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, bpe.read_vocabulary(path)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most exclusively."""
    return phrases.collocations(read_corpus(spark, folder, "documents"))
