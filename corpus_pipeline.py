"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables that belong to
the corpus (``documents``, ``labels``, ``benchmark``), and returns what it keeps.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import bpe, decontaminate, line_repeats, quality, queries, simhash
from tripcast.llm.common import free_name, read_corpus, stored_result


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly junk."""
    score = free_name(docs.columns, "score")
    scored = quality.score(docs, queries.quality_model(spark, folder), score_col=score)
    return scored.where(F.col(score) >= queries.ACCEPTED_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of a document that an earlier one has."""
    left = line_repeats.remove_repeated_lines(docs)
    left = left.drop(*left.columns[len(docs.columns):])  # its counts
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_leaks(docs, read_corpus(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again.

    What a stage stores for its own use is removed when its result is written.
    """
    docs = read_corpus(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored_result(partial(stage, spark, docs, folder))
    return docs
