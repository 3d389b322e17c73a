"""Incremental maintenance of the keyword index.

The index tables (chunks and postings) are kept as changes
(:mod:`servicebay.sources.changes`): an update writes the changed chunks and their
postings, and both become visible together.

``refresh`` compares two chunk snapshots by chunk key: a key only in the
new snapshot is ADDED, only in the old one DELETED, in both with any
column different CHANGED. Only those chunks are re-tokenised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from servicebay.operators import search
from servicebay.session import work_root
from servicebay.sources import changes

KEY = list(search.KEY)
CHUNK_FIELDS = ["relative_path", "document_type", "document_title", "model_number", "chunk_index", "chunk_text"]
INDEX_CHUNKS_SCHEMA = StructType(
    [
        StructField("relative_path", StringType()),
        StructField("chunk_index", IntegerType()),
        StructField("chunk_text", StringType()),
        StructField("document_type", StringType()),
        StructField("document_title", StringType()),
        StructField("model_number", StringType()),
        StructField("chunk_tokens", IntegerType()),
        StructField("row_hash", LongType()),
    ]
)
POSTINGS_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("relative_path", StringType()),
        StructField("chunk_index", IntegerType()),
        StructField("tf", IntegerType()),
        StructField("chunk_tokens", IntegerType()),
    ]
)


class IndexStore:
    """The keyword index as tables under ``base`` that changes are appended to."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.chunks = changes.ChangingTable(spark, base, "chunks", INDEX_CHUNKS_SCHEMA, KEY)
        self.postings = changes.ChangingTable(spark, base, "postings", POSTINGS_SCHEMA, KEY)

    def index(self) -> search.Index:
        """The index as of the last complete change, with statistics counted from its chunks."""
        chunks = self.chunks.read()
        return search.Index(chunks, self.postings.read(), search.index_stats(chunks))

    def update(self, change: int, new_chunks: DataFrame, replaced_keys: DataFrame) -> None:
        """Write, as part of ``change``, that the chunks at ``replaced_keys`` become ``new_chunks``."""
        built = search.build_index(new_chunks.select(*CHUNK_FIELDS))
        self.chunks.replace(change, built.chunks, replaced_keys)
        self.postings.replace(change, built.postings, replaced_keys)


def diff_chunks(old: DataFrame, new: DataFrame) -> DataFrame:
    """``relative_path, chunk_index, change`` for every key whose chunk row differs."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in CHUNK_FIELDS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in CHUNK_FIELDS])
    joined = o.join(
        n, (F.col("o_relative_path") == F.col("n_relative_path")) & (F.col("o_chunk_index") == F.col("n_chunk_index")), "full_outer"
    )
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in CHUNK_FIELDS])
    change = (
        F.when(F.col("o_relative_path").isNull(), F.lit("ADDED"))
        .when(F.col("n_relative_path").isNull(), F.lit("DELETED"))
        .when(~same, F.lit("CHANGED"))
    )
    return joined.select(
        F.coalesce("n_relative_path", "o_relative_path").alias("relative_path"),
        F.coalesce("n_chunk_index", "o_chunk_index").cast("int").alias("chunk_index"),
        change.alias("change"),
    ).filter(F.col("change").isNotNull())


def refresh(store: IndexStore, new_snapshot: DataFrame) -> DataFrame:
    """Bring the stored index to ``new_snapshot``; returns the changes applied.

    The changes are materialised once (they drive both the update and the
    result). A snapshot equal to the stored one publishes nothing.
    """
    work_root(store.spark)
    current = store.index().chunks.select(*CHUNK_FIELDS)
    found = diff_chunks(current, new_snapshot).checkpoint()
    if not found.isEmpty():
        touched = new_snapshot.join(found.filter(F.col("change") != "DELETED"), KEY, "left_semi")
        _apply(store, touched, found)
    return found


def build(store: IndexStore, snapshot: DataFrame) -> None:
    """Publish an index of ``snapshot`` in an empty store."""
    _apply(store, snapshot, snapshot)


def _apply(store: IndexStore, new_chunks: DataFrame, keys: DataFrame) -> None:
    change = changes.next_change(store.spark, store.base)
    store.update(change, new_chunks, keys)
    changes.complete(store.spark, store.base, change)
