"""Token ids of a corpus in compact files: Simple-8b words in Parquet rows.

A file row is one block: consecutive documents, their offsets in the block, and their ids packed
into 64-bit words. The top four bits of a word select how many ids it holds, from 60 of one bit
to one of 60 bits. Selector 15 marks an escape: the word holds the place of a larger value in the
block's ``escapes``. Parquet gives the files checksums, atomic commits and any store Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicebay.llm.encoding import encoder, portions, read_tokenizer

#: Ids in a word by selector; 0 is unused and 15 is the escape.
HELD = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 15
BLOCK_IDS = 1 << 14


def pack_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned integers, and the values of 60 bits or more that they refer to."""
    values = values.astype(np.uint64)
    if not len(values):
        return values, values
    # What fits n to a word also fits fewer, so only places where the last n fitted are tried with the next.
    selector = np.full(len(values), 14)
    fits = np.arange(len(values))
    for s in range(13, 0, -1):
        n = HELD[s]
        fits = fits[: np.searchsorted(fits, len(values) - n, "right")]
        wide = np.concatenate([[0], np.cumsum(values >> np.uint64(60 // n) != 0)])
        fits = fits[wide[fits + n] == wide[fits]]
        if not len(fits):
            break
        selector[fits] = s
    step, starts, at = HELD[selector].tolist(), [], 0
    while at < len(values):
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = selector[starts]
    large = values[starts] >> np.uint64(60) != 0
    chosen[large] = ESCAPE
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[~large]):
        n, own = HELD[s], chosen == s
        shifts = np.arange(n, dtype=np.uint64) * np.uint64(60 // n)
        words[own] |= np.bitwise_or.reduce(values[starts[own][:, None] + np.arange(n)] << shifts, axis=1)
    words[large] |= np.arange(large.sum(), dtype=np.uint64)
    return words, values[starts[large]]


def unpack_words(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values that ``pack_words`` packed, decoded selector by selector."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(HELD[selector])
    values = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        n, own = HELD[s], selector == s
        bits = 60 // n
        shifts = np.arange(n, dtype=np.uint64) * np.uint64(bits)
        found = (words[own][:, None] >> shifts) & np.uint64((1 << int(bits)) - 1)
        values[(ends[own] - n)[:, None] + np.arange(n)] = escapes[found.astype(np.int64)] if s == ESCAPE else found
    return values


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id``, and write the ids to ``path`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null or empty text is
    written as ``end_id`` alone. Rows of equal doc_id follow each other in any order. No rows give a
    readable folder without blocks.
    """
    kind, content = read_tokenizer(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(kind, content).ids, TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            words, escapes = pack_words(np.concatenate(held))
            offsets = np.cumsum([0, *map(len, held)])[:-1]
            row = [[part], [before], [size], [doc_ids], [offsets], [words.astype("<u8").tobytes()], [escapes.astype("<u8").tobytes()]]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, arrow.types, strict=True)], schema=arrow)

        for batch in batches:
            texts = (ids for some in portions(batch.column("text")) for ids in encode(some))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, held, size, before = [], [], 0, before + size
        if held:
            yield block()

    longs = pa.list_(pa.int64())
    arrow = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs), ("offsets", longs), ("words", pa.binary()), ("escapes", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, FILE_SCHEMA).write.option("compression", "none").parquet(path)


FILE_SCHEMA = "part int, ids_before long, n_ids long, doc_ids array<long>, offsets array<long>, words binary, escapes binary"


def read_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of ``write_ids``: doc_id, start (ids of all documents before), n_tokens and ids_crc32.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers; ``with_ids``
    adds the ids.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_words(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8")).astype("<u4")
                offsets = np.array(row["offsets"])
                ends = np.append(offsets[1:], row["n_ids"])
                own = [ids[a:b] for a, b in zip(offsets.tolist(), ends.tolist(), strict=True)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + offsets),
                    pa.array(ends - offsets),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()),
                ]
                columns += [pa.array(own, pa.list_(pa.int64()))] * with_ids
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each written file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("ids_before"))
    return placed.select("start", "n_ids", "doc_ids", "offsets", "words", "escapes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )
