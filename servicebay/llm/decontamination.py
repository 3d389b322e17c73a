"""Finding test items of a benchmark inside training documents.

The test items form the inverted index and every passage of every document is a query against it.
BM25 weights are divided by the item's own total, so a passage that holds all of an item scores 1.
Items of similar length form blocks, and an index term keeps its largest weight in each block. A block
whose largest weights cannot add up to the threshold is skipped for a passage. In the others the lists of
the passage's terms skip to the next item that could still reach it, and only such items are scored
(block-max WAND). What remains is aligned with the item word by word, so that a
copy with a few changed words is found too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+")
_LAST_PART = re.compile(r"(?<=[.?!:])\s+|\n+")
#: Bounds the size of an index, which every task holds. The documents are read once for each index.
WORDS_PER_INDEX = 500_000
BLOCKS = 100


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's last sentence or line (the answer) and of what comes before it (the question)."""
    parts = [w for w in map(words, _LAST_PART.split(text)) if w]
    return [w for part in parts[:-1] for w in part] or parts[-1], parts[-1]


def runs(tokens: list[str], n: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``n`` words, or the whole sequence if it is shorter."""
    return {tuple(tokens[k : k + n]) for k in range(max(1, len(tokens) - n + 1))}


def _places(part: list[str]) -> dict[str, int]:
    """For each word the places where it stands, as bits."""
    places: dict[str, int] = {}
    for k, w in enumerate(part):
        places[w] = places.get(w, 0) | 1 << k
    return places


def closest_window(part: list[str], passage: list[str]) -> list[str]:
    """The words of ``passage`` that become ``part`` with the fewest edits, and up to a quarter more before them.

    The column of edit distances is held as bits of its differences (Myers' algorithm).
    """
    places, n = _places(part), len(part)
    every, last = (1 << n) - 1, 1 << (n - 1)
    up, down, edits, best = every, 0, n, (n, 0)
    for end, w in enumerate(passage, 1):
        same = places.get(w, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & every, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 & every, less << 1 & every
        up, down = (less | ~(same | down | more)) & every, more & (same | down)
        best = min(best, (edits, end))
    return passage[max(0, best[1] - n - n // 4) : best[1]]


def in_order(part: list[str], window: list[str]) -> int:
    """How many words of ``part`` stand in ``window`` in the same order."""
    places, every = _places(part), (1 << len(part)) - 1
    missing = every
    for w in window:
        met = missing & places.get(w, 0)
        missing = ((missing + met) | (missing - met)) & every
    return len(part) - missing.bit_count()


def shares_held(question: list[str], answer: list[str], passage: list[str], overlap: float, run: int) -> tuple[float, float] | None:
    """The shares of question and answer that ``passage`` holds, or None if it does not hold the item."""
    shares = []
    for part in (question, answer):
        own = runs(part, run)
        share = len(own & runs(passage, min(run, len(part)))) / len(own)
        shares.append(share if share == 1 else max(share, in_order(part, closest_window(part, passage)) / len(part)))
        if shares[-1] < overlap and len(part) not in (3, 4):
            return None
    if min(shares) < overlap:
        # One changed word is more than a fifth of a short part, whose other words must then stand in their place.
        item = question + answer if question is not answer else answer
        window = closest_window(item, passage)
        ends = window[: len(window) - len(answer) + 1] if question is not answer else window, window[-len(answer) - 1 :]
        if in_order(item, window) < overlap * len(item):
            return None
        if any(s < overlap and in_order(p, e) < len(p) - 1 for s, p, e in zip(shares, (question, answer), ends, strict=True)):
            return None
    return shares[0], shares[1]


@dataclass(frozen=True)
class ItemStatistics:
    """Of all items with words: their number, mean and largest length, and in how many each word stands."""

    items: int
    mean: float
    longest: int
    df: dict[str, int]


def item_statistics(items: DataFrame) -> ItemStatistics:
    """Statistics of the whole benchmark, so that scores do not depend on how it is divided into indexes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(map(len, found), pa.int64()), pa.array([list(set(w)) for w in found], pa.list_(pa.string()))], ["n", "words"])

    counted = items.select("text").mapInArrow(count, "n long, words array<string>").filter("n > 0")
    whole = counted.agg(F.count(F.lit(1)).alias("items"), F.avg("n").alias("mean"), F.max("n").alias("longest")).first()
    df = {r.word: r.df for r in counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df")).collect()}
    return ItemStatistics(whole.items, whole.mean or 1.0, whole.longest or 1, df)


class ItemIndex:
    """Block-max BM25 index over a bounded number of a benchmark's test items, given as (id, text)."""

    def __init__(self, items: list[tuple[object, str]], known: ItemStatistics, k1: float = 1.2, b: float = 0.75) -> None:
        items = sorted(((i, t, words(t)) for i, t in items if words(t)), key=lambda x: (len(x[2]), x[1], str(x[0])))
        self.ids = [i for i, _, _ in items]
        self.parts = [question_and_answer(t) for _, t, _ in items]
        self.stride = known.longest
        counts = [Counter(w) for _, _, w in items]
        self.block_items = max(1, -(-len(items) // BLOCKS))
        self.terms = {t: k for k, t in enumerate(sorted({t for c in counts for t in c}))}
        self.block_max = np.zeros((len(self.terms), -(-len(items) // self.block_items)), np.float32)
        self.postings: list[dict[int, float]] = [{} for _ in self.terms]
        for k, (c, (_, _, own)) in enumerate(zip(counts, items, strict=True)):
            norm = k1 * (1 - b + b * len(own) / known.mean)
            weight = {t: np.log(1 + (known.items - known.df[t] + 0.5) / (known.df[t] + 0.5)) * n * (k1 + 1) / (n + norm) for t, n in c.items()}
            total = sum(weight[t] for t in sorted(weight))
            for t, w in weight.items():
                term, block = self.terms[t], k // self.block_items
                self.postings[term][k] = w / total
                self.block_max[term, block] = max(self.block_max[term, block], w / total)
        self.holders = [list(held) for held in self.postings]

    def _pivots(self, terms: list[int], block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """Items of a block that score ``threshold`` or more for a passage with ``terms``.

        The terms stand in order of their next item. Where their largest weights first add up to the threshold is
        the pivot: no item before it can score enough, so the terms ahead of it skip to it.
        """
        start, end = block * self.block_items, (block + 1) * self.block_items
        most = dict(zip(terms, self.block_max[terms, block].tolist(), strict=True))

        def cursor(term: int, item: int, lo: int = 0) -> list[tuple[int, int, int]]:
            at = bisect_left(self.holders[term], item, lo)
            return [(self.holders[term][at], term, at)] if at < len(self.holders[term]) and self.holders[term][at] < end else []

        ahead = sorted(c for term in terms if most[term] for c in cursor(term, start))
        while ahead:
            reach = 0.0
            for pivot, term, _ in ahead:
                reach += most[term]
                if reach >= threshold * 0.9999:
                    break
            else:
                return
            if ahead[0][0] == pivot:
                score = sum(self.postings[term][pivot] for item, term, _ in ahead if item == pivot)
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            ahead = sorted(c for item, term, at in ahead for c in (cursor(term, pivot, at) if item < pivot else [(item, term, at)]))

    def search(self, tokens: list[str], threshold: float) -> dict[int, list[tuple[float, int]]]:
        """For each item the passages that score at least ``threshold`` for it: score and first word.

        A passage is two strides long and starts every stride, a stride being the longest item, so any
        copy of an item lies whole in one passage.
        """
        found = np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))
        at = np.flatnonzero(found >= 0)
        if not len(at):
            return {}
        n = len(self.terms)
        pairs = np.unique(at // self.stride * n + found[at])  # each term once in a stride
        stride, term = np.divmod(pairs, n)
        first = np.flatnonzero(np.diff(stride, prepend=-1))
        bound = np.zeros((len(tokens) // self.stride + 2, self.block_max.shape[1]), np.float32)
        bound[stride[first]] = np.add.reduceat(self.block_max[term], first)
        hits: dict[int, list[tuple[float, int]]] = {}
        passages, blocks = np.nonzero(bound[:-1] + bound[1:] >= threshold * 0.9999)
        for passage, block in zip(passages.tolist(), blocks.tolist(), strict=True):
            lo, hi = np.searchsorted(stride, (passage, passage + 2))
            for k, score in self._pivots(np.unique(term[lo:hi]).tolist(), block, threshold):
                hits.setdefault(k, []).append((score, passage * self.stride))
        return hits


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, run: int = 5) -> DataFrame:
    """Which test items each document holds: doc_id, item_id, score, question_overlap, answer_overlap.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A document holds an item
    if a passage scores at least ``threshold`` and has at least the share ``overlap`` of the item's
    question and of its answer: of the words, in order and close together, or of the ``run``-word
    runs, in any order. A question or answer of three or four words may lack one. Null texts and texts without words
    hold nothing and are held by nothing. Repeated rows give repeated results. Items are indexed
    in portions of bounded size, each of which is held against all documents.
    """
    items = items.select("item_id", "text").filter(F.col("text").isNotNull())
    known = item_statistics(items)
    portions = -(-round(known.items * known.mean) // WORDS_PER_INDEX) if known.items else 0
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, portions)))
    types = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(portions):
        index = ItemIndex([(r.item_id, r.text) for r in items.filter(part == k).collect()], known)
        found = found.union(docs.select("doc_id", "text").mapInArrow(_search(index, threshold, overlap, run, types), schema))
    return found


def _search(index: ItemIndex, threshold: float, overlap: float, run: int, types: list[str]):
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = pa.schema([("doc_id", arrow[types[0]]), ("item_id", arrow[types[1]]), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                tokens = words(text)
                for k, passages in index.search(tokens, threshold).items():
                    verified = []
                    for score, start in passages:
                        shares = shares_held(*index.parts[k], tokens[start : start + 2 * index.stride], overlap, run)
                        if shares:
                            verified.append((score, *shares))
                    if verified:
                        rows.append((doc_id, index.ids[k], *max(verified)))
            yield pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in enumerate(columns.types)], schema=columns)

    return search
