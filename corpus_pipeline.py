"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, and its result is stored before the next begins,
so a run can be inspected stage by stage and a lost executor repeats no earlier stage. All stages but
the last return the columns of ``documents``. Null and empty texts leave in the first stage, as they
have no language; tables without rows pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from servicebay.llm import decontamination, exact_copies, language, packing, shingle_join
from servicebay.llm.storage import stored
from servicebay.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the labelled ones are in."""
    return language.keep_identified(docs, language.fit(docs.filter(~language.held_out())))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return docs.join(exact_copies.find_copies(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the smallest id."""
    similar = shingle_join.similar_groups(docs, n=5, percent=80).filter("component_id != doc_id")
    return docs.join(similar.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
