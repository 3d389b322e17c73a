"""Exact copies among documents, found by comparing recipes of chunks.

A text is cut where its content says so: a chunk ends at the first end of a sentence or line after
1,024 characters. Equal texts have equal chunks, and an edited text still shares most of them. Each
chunk becomes a 64-bit identifier, a document the ordered list of its identifiers. Only these lists
are compared and moved between machines; each text is read once, where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe``: id, SHA-256 digest and length of each chunk in order.

    A null text counts as empty; an empty text has an empty recipe.
    """
    text = F.coalesce("text", F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    described = F.transform(
        chunks, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"), F.octet_length(c).alias("n_bytes"))
    )
    return docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), described.alias("recipe"))


def chunk_dictionary(recipes: DataFrame) -> DataFrame:
    """Every distinct chunk of the corpus once: ``id``, ``digest`` and ``n_bytes``."""
    return recipes.select(F.explode("recipe").alias("chunk")).select("chunk.*").distinct()


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row the document that stands for all equal texts, by default the one of largest ``doc_id``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are compared as
    they are; null counts as empty. Rows that repeat a ``doc_id`` with its text count towards the group
    and stay or go together. Other columns are ignored, and no rows give no rows.
    """
    recipes = stored(chunk_recipes(docs), "recipes")
    # An identifier is good if it stands for one chunk only; should two chunks ever share one, digests are compared.
    shared = chunk_dictionary(recipes).groupBy("id").count().filter("count > 1")
    recipes = recipes.withColumn("key", F.col("recipe.id" if shared.isEmpty() else "recipe.digest"))
    groups = recipes.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.filter("group_size > 1"), "copies")
    return recipes.join(groups, "key", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
