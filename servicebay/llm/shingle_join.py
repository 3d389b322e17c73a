"""Joining documents whose sets of word n-grams are similar, and the groups that such links form.

Equal sets are joined at once. Of the others, two sets of Jaccard similarity t differ in at most (1 - t) / t of the
n-grams of either. So if all n-grams are dealt into more classes than that, some class holds the same of both. All
documents that have the same n-grams in a class meet in one group, named by its smallest document. A class holds several
n-grams of a document, so single n-grams that many documents have in common bring none together, however large the corpus.

If t is small, classes would hold too few n-grams. Then single ones are compared: in any common order of all n-grams two similar
sets share about a third of the first 1.5 (1 - t) of theirs. The order puts common n-grams last.

In a group the sets form a prefix tree, rarest
n-grams first. What other sets share with a common beginning is counted once for the whole branch, and a set or branch is
left as soon as what remains cannot reach the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.llm.components import connected_components
from servicebay.llm.storage import stored

#: An n-gram that this share of the documents holds is common. So there are at most twice the mean set size over it.
COMMON_SHARE = 0.001
#: Groups with more n-grams than this are compared in parts, each pair of parts by a task of its own.
PART_SHINGLES = 4_000_000
#: Most numbers of 64 bits that tell which documents are compared.
FILTER_WORDS = 1 << 17
#: From this similarity on, classes of n-grams are compared instead of single ones.
CLASSES_FROM_PERCENT = 75
#: Sets are dealt into as many classes as suit the largest set of their range of sizes. These are the ends of the ranges.
SIZE_RANGES = [8]
while SIZE_RANGES[-1] < 1 << 40:
    SIZE_RANGES.append(SIZE_RANGES[-1] * 3 // 2)
_ARROW_IDS = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the text's runs of ``n`` words.

    Words are separated by spaces and the ASCII controls 9 to 13, and A-Z count as a-z. A text of
    fewer words has one shingle, all its words; without words it has none.
    """
    b = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.flatnonzero(~_IS_SPACE[b])
    if not len(inside):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    lengths = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _ODD))
    words = _mixed(np.add.reduceat(_BYTE[b[inside]] * powers[place], first))
    n = min(n, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = _mixed(runs * _ODD + words[k : len(words) - n + 1 + k])
    runs >>= np.uint64(1)
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


class PrefixTree:
    """Sets of n-grams, each in the same order, rarest first, in a tree that keeps equal beginnings once.

    The sets are sorted, so a node is a range of them with the length of the beginning that they share. An
    n-gram that no other set has counts in the size of its set, but is left out of the tree, and so is a
    set with too many of these to be similar to any other.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        _, grams, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.grams = len(times)
        rank = np.empty(self.grams, np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(self.grams)
        owner = np.repeat(np.arange(len(sets)), sizes)
        met = times[grams] > 1
        spare = (100 - percent) * sizes // 100 - np.bincount(owner[~met], minlength=len(sets))
        met &= spare[owner] >= 0
        ordered = np.sort(owner[met] * self.grams + rank[grams[met]])
        ends = np.searchsorted(ordered, np.arange(1, len(sets)) * self.grams)
        lists = np.split(ordered % self.grams, ends)
        self.members = np.array(sorted((k for k, own in enumerate(lists) if len(own)), key=lambda k: lists[k].astype(">u4").tobytes()), np.int64)
        self.size, self.spare = sizes[self.members], spare[self.members]
        self.length = np.array([len(lists[k]) for k in self.members], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.length)])
        self.flat = np.concatenate([lists[k] for k in self.members] or [np.empty(0, np.int64)])
        holder = np.repeat(np.arange(len(self.members)), self.length)
        self.keys = holder * self.grams + self.flat
        self.holders = holder[np.argsort(self.flat, kind="stable")]
        self.holders_end = np.cumsum(np.bincount(self.flat, minlength=self.grams))
        self.wanted = np.zeros(self.grams, bool)
        self.group = np.arange(len(self.members))
        self.grouped = [[k] for k in range(len(self.members))]

    def own(self, k: int) -> np.ndarray:
        return self.flat[self.start[k] : self.start[k + 1]]

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that unite all similar sets, as places in the list given."""
        nothing = np.empty(0, np.int64)
        ahead = [(0, len(self.members), 0, nothing, nothing)] if len(self.members) else []
        while ahead:
            lo, hi, depth, near, shared = ahead.pop()
            path, last = self.own(lo), self.own(hi - 1)
            end = min(len(path), len(last))
            parted = np.flatnonzero(path[depth:end] != last[depth:end])
            end = depth + int(parted[0]) if len(parted) else end
            # A similar set has one of the first `spare + 1` n-grams. After these no new one can turn up.
            opening = int(self.spare[lo:hi].max()) + 1
            if depth < min(opening, end):
                step = path[depth : min(opening, end)]
                near, shared = self._met(step, near, shared)
                depth += len(step)
                near, shared = self._possible(lo, hi, depth, near, shared)
            if hi - lo > 1 and depth < end and len(near):
                shared = shared + self._matches(near, path[depth:end])
                near, shared = self._possible(lo, hi, end, near, shared)
            if end >= opening and not len(near):
                continue
            if hi - lo > 1:
                depth = end
            while lo < hi and self.length[lo] == end:
                yield from self._finish(lo, depth, near, shared)
                lo += 1
            if lo < hi:
                turns = np.flatnonzero(np.diff(self.flat[self.start[lo:hi] + end])) + lo + 1
                bounds = [lo, *turns.tolist(), hi]
                ahead += [(i, j, end, near, shared) for i, j in zip(bounds[-2::-1], bounds[:0:-1], strict=True)]

    def _met(self, step: np.ndarray, near: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All sets with an n-gram of ``step`` join those near; with how many n-grams each shares."""
        found = [self.holders[self.holders_end[g - 1] if g else 0 : self.holders_end[g]] for g in step.tolist()]
        sets, place = np.unique(np.concatenate([near, *found]), return_inverse=True)
        times = np.concatenate([shared, np.ones(len(place) - len(near), np.int64)])
        return sets, np.bincount(place, times, len(sets)).astype(np.int64)

    def _matches(self, sets: np.ndarray, step: np.ndarray) -> np.ndarray:
        """How many n-grams of ``step``, a part of a path, each of ``sets`` has."""
        if not len(step):
            return np.zeros(len(sets), np.int64)
        first = np.searchsorted(self.keys, sets * self.grams + step[0])
        counts = np.searchsorted(self.keys, sets * self.grams + step[-1], "right") - first
        upto = np.concatenate([[0], np.cumsum(counts)])
        self.wanted[step] = True
        held = self.wanted[self.flat[np.repeat(first - upto[:-1], counts) + np.arange(upto[-1])]]
        self.wanted[step] = False
        held = np.concatenate([[0], np.cumsum(held)])
        return held[upto[1:]] - held[upto[:-1]]

    def _possible(self, lo: int, hi: int, depth: int, near: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``near`` that what remains of them and of the branch can still make similar to a set of the branch."""
        t, size, sizes = self.percent, self.size[near], self.size[lo:hi]
        left = self.start[near + 1] - np.searchsorted(self.keys, near * self.grams + self.flat[self.start[lo] + depth - 1], "right")
        most = shared + np.minimum(left, self.length[lo:hi].max() - depth)
        keep = (near < hi) & (100 * size >= t * sizes.min()) & (100 * sizes.max() >= t * size) & ((100 + t) * most >= t * (size + sizes.min()))
        return near[keep], shared[keep]

    def _finish(self, k: int, depth: int, near: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of set ``k`` to earlier ones, the nearest first; sets already united with it are passed over."""
        t, rest, some = self.percent, self.own(k)[depth:], 8
        open_ = (near < k) & (self.group[near] != self.group[k])
        near, shared = near[open_], shared[open_]
        order = np.argsort(-shared, kind="stable")
        near, shared = near[order], shared[order]
        while len(near):
            total = shared[:some] + self._matches(near[:some], rest)
            for other in near[:some][(100 + t) * total >= t * (self.size[near[:some]] + self.size[k])].tolist():
                if self.group[other] != self.group[k]:
                    self._unite(k, other)
                    yield int(self.members[k]), int(self.members[other])
            near, shared, some = near[some:], shared[some:], 4 * some
            apart = self.group[near] != self.group[k]
            near, shared = near[apart], shared[apart]

    def _unite(self, a: int, b: int) -> None:
        small, large = sorted((int(self.group[a]), int(self.group[b])), key=lambda g: len(self.grouped[g]))
        self.group[self.grouped[small]] = large
        self.grouped[large] += self.grouped[small]


def early_shingles(size: int, percent: int) -> tuple[int, int]:
    """How many first shingles of a set to look at, and how many of them a similar set shares at least.

    A set has at most ``missing`` shingles that a similar one lacks, so the k-th shingle that both have
    stands among the first ``missing + k`` of each. Looking half as far again keeps k at half of ``missing``.
    """

    def allowance(n: int) -> tuple[int, int]:
        missing = (100 - percent) * n // 100
        return missing, missing // 2 + 1

    smallest = -(-percent * size // 100)
    return min(size, sum(allowance(size))), allowance(smallest)[1]


def class_keys(own: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the shingles that a sorted set has in each class, and how many of them a similar set shares at least.

    Two sets meet in the size range of the smaller one, so a set is also dealt out for ranges below its own that
    a similar set can be in. Each shingle that only one of two sets has spoils one class. Empty classes count only
    for a set that has shingles in too few classes to be sure of an unspoilt one.
    """
    keys, least, n = [], len(own), len(own)
    own_range = bisect_left(SIZE_RANGES, n)
    for k in range(own_range, -1, -1):
        if percent * n > 100 * SIZE_RANGES[k]:
            break
        most = (100 - percent) * SIZE_RANGES[k] // percent
        classes = most + most // 8 + 1
        first = np.searchsorted(own, np.arange(classes, dtype=np.uint64) * np.uint64((1 << 63) // classes))
        held = np.diff(first, append=n) > 0
        sums = np.zeros(classes, np.uint64)
        sums[held] = np.add.reduceat(_mixed(own * _ODD), first[held])
        spoilt = (100 - percent) * min(n, SIZE_RANGES[k]) // percent
        sure = int(held.sum()) - spoilt
        found = _mixed(sums + _mixed((np.arange(classes, dtype=np.uint64) + np.uint64(k << 40)) * _ODD + np.uint64(1)))
        keys.append(found[held] if sure > 0 else found)
        least = min(least, max(sure, 1))
    return np.concatenate(keys) >> np.uint64(1) if n else own, least


def _common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Hashes of the n-grams that a share of all documents holds, found in every part of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, n) for t in batch.column("text").to_pylist()] or [np.empty(0, np.uint64)]
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times >= max(4, COMMON_SHARE * len(sets))
            yield pa.record_batch([pa.array(np.append(found[often].astype(np.int64), -1)), pa.array(np.append(times[often], len(sets)))], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts, "common-shingles")
    total = counts.filter("shingle = -1").first()
    common = counts.filter((F.col("shingle") >= 0) & (F.col("n") >= COMMON_SHARE / 2 * (total.n if total else 0)))
    return np.sort(common.select("shingle").toArrow()["shingle"].to_numpy().astype(np.uint64))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest ``doc_id`` that links lead to. Null and empty texts, and those
    without words, have no shingles and no links; a row without ``doc_id`` has no links either. Repeated rows are linked like copies. Other columns are
    ignored. Two different shingles count as one with a chance of one in 2**63.
    """
    common = _common_shingles(docs, n) if percent < CLASSES_FROM_PERCENT else np.empty(0, np.uint64)

    def early_of(own: np.ndarray) -> tuple[np.ndarray, int]:
        place = np.searchsorted(common, own)
        rare = own[common[np.minimum(place, len(common) - 1)] != own] if len(common) else own
        early, least = early_shingles(len(own), percent)
        if len(rare) < early:
            rare = np.concatenate([rare, np.setdiff1d(own, rare, assume_unique=True)])
        return rare[:early], least

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                own = shingles(text, n)
                keys, least = early_of(own) if percent < CLASSES_FROM_PERCENT else class_keys(own, percent)
                rows.append((len(own), None if doc_id is None else _digest(own), least, keys.astype(np.int64)))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "digest", "least", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, digest binary, least long, keys array<long>"), "shingle-sets")

    distinct = sets.filter("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "least", "keys")).alias("s"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.select("digest", "copies", "s.*"), "distinct-sets")
    held = distinct.select("doc_id", F.explode("keys").alias("key"))
    meeting = held.groupBy("key").agg(F.min("doc_id").alias("group"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    meeting = stored(meeting.select("key", "group"), "shared-keys")
    shared = held.join(meeting, "key").groupBy("doc_id", "group").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("doc_id")  # a row for each group of one document
    shared = shared.withColumns({"total": F.sum("n").over(own), "upto": F.sum("n").over(own.orderBy("n", "group").rowsBetween(Window.unboundedPreceding, 0))})
    # Two similar documents share `least` keys or more. Each may leave its smallest groups as long as
    # they hold fewer than half of these, and still the two meet in some group.
    shared = shared.join(distinct, "doc_id").filter("total >= least and 2 * upto >= least")
    members = stored(shared.select("group", "doc_id", "n_shingles"), "groups")
    links = _links(docs, members, n, percent, id_type)

    found = connected_components(links)
    named = distinct.join(found, distinct.doc_id == found.node, "left").filter("copies > 1 or component is not null")
    named = stored(named.select("digest", F.coalesce("component", "doc_id").alias("component")), "components")
    return sets.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _digest(own: np.ndarray) -> bytes | None:
    """128 bits that tell sets apart; null for the empty set."""
    if not len(own):
        return None
    return np.array([_mixed(own * _ODD).sum(), _mixed(own + _ODD).sum()], np.uint64).tobytes()


def _likely(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those that are not ``members``, so that few texts are shuffled to meet these.

    Bits of at most ``FILTER_WORDS`` numbers say which hashes members have. With very many members they let all pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    word, mask = F.floor(bit / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    held = members.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    found = docs.withColumn("_word", word).join(F.broadcast(held), "_word")
    return found.filter(F.col("_bits").bitwiseAND(mask) != 0).select(*docs.columns)


def _links(docs: DataFrame, members: DataFrame, n: int, percent: int, id_type: str) -> DataFrame:
    """Links (``a``, ``b``) that unite all similar members of each group."""
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.filter("n > 1").drop("n"), "group-sizes")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))
    placed = members.join(sizes, "group").select("doc_id", "group", F.explode(pairs).alias("pair"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("a", _ARROW_IDS[id_type]), ("b", _ARROW_IDS[id_type])])
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("group", "i", "j", "doc_id", "text")), strict=True))
        for _, met in groupby(rows, itemgetter(0, 1, 2)):
            ids, sets = zip(*((row[3], shingles(row[4], n)) for row in met), strict=True)
            links = [(ids[a], ids[b]) for a, b in PrefixTree(sets, percent).links()]
            if links:
                yield pa.record_batch([pa.array(side, t) for side, t in zip(zip(*links, strict=True), kind.types, strict=True)], schema=kind)

    texts = placed.join(_likely(docs, members), "doc_id").select("group", "pair.i", "pair.j", "doc_id", "text")
    texts = texts.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
    return texts.mapInArrow(unite, f"a {id_type}, b {id_type}")
