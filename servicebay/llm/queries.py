"""Corpus jobs over a folder of stored tables, each called with (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from servicebay.llm import (
    decontamination,
    filter_audit,
    id_files,
    language,
    main_text,
    packing,
    repeated_passages,
    shingle_join,
    token_counts,
    toxicity,
    warc,
)
from servicebay.llm import exact_copies as copies
from servicebay.session import new_table_path
from servicebay.sources.tables import read_table


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets and find texts over 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with as little padding as possible."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as compact token-id files, read back to one row of place and checksum per document."""
    path = new_table_path(spark, "token-ids")
    id_files.write_ids(read_table(spark, folder, "documents"), path, _tokenizer())
    return id_files.read_ids(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs.filter(~language.held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~language.held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", language.held_out().alias("held_out"), "score", "predicted")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark's test items, and which, so that they can be kept out of training."""
    return decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return copies.find_copies(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles, directly or through others."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"), n=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages in WARC archives that store equal payloads once, as the archives give them back."""
    path = new_table_path(spark, "archive")
    warc.archive_pages(read_table(spark, folder, "pages"), path)
    return warc.archived_pages(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other surroundings."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, by language, and each one's fair share."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
