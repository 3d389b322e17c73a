"""Packing documents into as few training sequences of a fixed length as possible.

Only lengths decide where a piece goes, and there are no more distinct lengths than tokens in a
sequence. So the job counts pieces by length, solves the packing for those counts, and lets each
piece find its place by its rank among the pieces of its length. The solution is as small for a
billion documents as for a thousand.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.llm.encoding import encoder, portions, read_tokenizer
from servicebay.llm.storage import stored

_RANK_BITS = 44


def fullest_bin(counts: Counter[int], capacity: int) -> dict[int, int]:
    """The largest length of ``counts`` with the others that leave the least slack beside it.

    Bit ``s`` of ``sums`` says that some of the lengths seen so far add up to ``s``.
    """
    largest = max(counts)
    room, sums, steps = capacity - largest, 1, []
    for length in sorted(counts, reverse=True):
        if sums >> room:
            break
        steps.append((length, sums))
        more = sums
        for _ in range(min(counts[length] - (length == largest), room // length)):
            more = (more << length) & ((2 << room) - 1)
            sums |= more
    chosen, total = Counter({largest: 1}), sums.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] += 1
            total -= length
    return dict(chosen)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Minimum bin slack over whole counts: (length, first rank, pieces a sequence, first sequence, offset).

    Each step fills one sequence as full as the remaining lengths allow, and repeats that filling
    while the counts last.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    used: Counter[int] = Counter()
    places, sequences = [], 0
    while left:
        chosen = fullest_bin(left, capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            places.append((length, used[length], n, sequences, offset))
            used[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    return places


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Piece lengths of one document; only the first may be shorter than a whole sequence."""
    first = n_tokens % capacity
    return [first] * bool(first) + [capacity] * (n_tokens // capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens, ended by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``sequence_id``, ``offset`` (place in the sequence), and the ``ids`` themselves if asked for.

    Documents longer than a sequence are cut, others are kept whole. A null or empty text gives a
    piece that holds only ``end_id``. Repeated rows are packed as often as they occur. No rows give
    no sequences. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind, content = read_tokenizer(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "nth"]
    names = names if with_ids else [n for n in names if n != "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(kind, content).ids, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: dict[str, list] = {n: [] for n in names}
            texts = (ids for some in portions(batch.column("text")) for ids in encode(some))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids, start = np.append(ids, np.uint32(end_id)).astype("<u4"), 0
                for k, length in enumerate(cut_lengths(len(ids), capacity)):
                    own = ids[start : start + length]
                    row = {"doc_id": doc_id, "piece": k, "start": start, "length": length, "part": part}
                    row |= {"ids_crc32": zlib.crc32(own), "nth": seen[length], "ids": own}
                    for n in names:
                        rows[n].append(row[n])
                    seen[length] += 1
                    start += length
            yield pa.RecordBatch.from_pydict(rows, schema=arrow)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    kinds = {"piece": "int", "part": "int", "ids": "array<long>"}
    schema = ", ".join(f"{n} {doc_id if n == 'doc_id' else kinds.get(n, 'long')}" for n in names)
    to_arrow = {"int": pa.int32(), "array<long>": pa.list_(pa.int64())}
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[doc_id]
    arrow = pa.schema([(n, id_type if n == "doc_id" else to_arrow.get(kinds.get(n), pa.int64())) for n in names])
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, schema), "pieces")

    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = stored(by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << _RANK_BITS) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            own = places[np.searchsorted(keys, (length << _RANK_BITS) + rank, "right") - 1]
            fill, within = np.divmod(rank - own[:, 1], own[:, 2])
            found = [pa.array(own[:, 3] + fill), pa.array(own[:, 4] + within * length)]
            yield pa.record_batch([*(batch.column(n) for n in kept), *found], [*kept, "sequence_id", "offset"])

    kept = [n for n in names if n not in ("part", "nth")]
    # The counts grow with the corpus, so they are not broadcast; the pieces to sort are narrow rows.
    ranked = pieces.join(by_part.select("part", "length", "before").hint("merge"), ["part", "length"])
    ranked = ranked.select(*kept, (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"{ranked.select(*kept).schema.simpleString()[7:-1]}, sequence_id:long, offset:long")
