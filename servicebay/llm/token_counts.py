"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servicebay.llm.encoding import encoder, portions, read_tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of each document's text, and whether it has more than ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every input row gives one
    row, repeated ones too. A null text counts as empty: no bytes, no tokens. Tasks encode texts in
    portions of about equal size, cut long ones at safe places, and return lengths only.
    """
    kind, content = read_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(kind, content).ids
        for batch in batches:
            text = batch.column("text")
            tokens = pa.array([len(ids) for texts in portions(text) for ids in encode(texts)], pa.int64())
            size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), size, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    )
