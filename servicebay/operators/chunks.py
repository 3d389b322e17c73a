"""Chunk tables: documents cut into overlapping, indexed chunks.

Chunking runs the splitter of :mod:`servicebay.functions.chunking` over
Arrow batches and gives one row per chunk with a 0-based index, keeping the
document's columns. Chunks leave the task after every few documents, so its
memory doesn't grow with their number. No shuffle is involved: a document is
chunked where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from servicebay.functions.chunking import DEFAULT_OVERLAP, DEFAULT_SIZE, split_text
from servicebay.sources import versioned

CHUNK_COLUMNS = ("relative_path", "document_type", "document_title", "model_number", "chunk_index", "chunk_text")
# Documents whose chunks a task holds at a time.
TEXTS_AT_ONCE = 64


def _explode(df: DataFrame, text: str, keep: list[str], size: int, overlap: int, fmt: str) -> DataFrame:
    """``keep..., chunk_index, chunk_text`` for every chunk of the column ``text``."""
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                pieces = [split_text(t, size, overlap, fmt) if t is not None else [] for t in part.column(text).to_pylist()]
                rows = pa.array([row for row, own in enumerate(pieces) for _ in own], pa.int64())
                index = pa.array([k for own in pieces for k in range(len(own))], pa.int32())
                chunks = pa.array([piece for own in pieces for piece in own], pa.string())
                yield pa.record_batch([*(part.column(c).take(rows) for c in keep), index, chunks], [*keep, "chunk_index", "chunk_text"])

    kinds = [f"{c} {df.schema[c].dataType.simpleString()}" for c in keep]
    return df.select(*keep, text).mapInArrow(split, ", ".join([*kinds, "chunk_index int", "chunk_text string"]))


def chunk_documents(
    raw_text: DataFrame, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP, fmt: str = "markdown"
) -> DataFrame:
    """The chunk table of a raw text table; documents without text give no rows."""
    keep = ["relative_path", "document_type", "document_title", "model_number"]
    return _explode(raw_text, "extracted_text", keep, size, overlap, fmt).select(*CHUNK_COLUMNS)


def chunk_texts(
    documents: DataFrame, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP, fmt: str = "markdown"
) -> DataFrame:
    """``doc_id, chunk_index, chunk_text`` for a ``documents`` table."""
    return _explode(documents, "text", ["doc_id"], size, overlap, fmt)


def write_chunks(spark: SparkSession, chunks: DataFrame, base: str) -> None:
    """Publish ``chunks`` as the new version of the chunk table of the table set at ``base``."""
    versioned.publish(spark, base, {"chunks": chunks.select(*CHUNK_COLUMNS)})
