"""Passages that stand in several documents, removed from all but the first.

A repeated passage shows in a suffix tree as an internal node at least a passage deep: all suffixes below
it begin with the same words. A tree over a whole corpus fits no machine, so the suffixes are split by what
they begin with, and each group builds its own subtree.

Only some suffixes need a place in the trees. Of the eight-word grams inside each window of 50 words, the
one with the smallest hash is its anchor. Equal windows have equal anchors at the same place, and
neighbouring windows mostly share theirs. So a suffix starts at each anchor, split off by its first eight
words, and a second tree holds the words before the anchor, read backwards. Two windows are equal if their
suffixes meet deep enough in both trees. Suffixes whose eight words stand in many documents are split by
a longer prefix, the whole window, so that no group grows with the corpus.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

WINDOW = 50
PREFIX = 8
#: Suffixes in a subtree's group, and most suffixes with one short prefix: some 100 MB of Python memory.
GROUP_SUFFIXES = 4_000
CROWDED = 20_000
BATCH_ROWS = 5_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)
SUFFIX_SCHEMA = "doc_id long, version long, prefix long, windows int, before int, words binary, starts array<int>"
WINDOW_SCHEMA = "doc_id long, version long, passage binary, starts array<int>"


def find_anchors(words: list[bytes], window: int, prefix: int) -> np.ndarray:
    """Rows of hash, first window, number of windows, and words from there to the anchor, for each anchor."""
    if len(words) < window:
        return np.zeros((0, 4), np.int64)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    grams = np.zeros(len(words) - prefix + 1, np.uint64)
    for k in range(prefix):
        grams = grams * _FACTOR + hashes[k:k + len(grams)]
    grams = (grams ^ grams >> np.uint64(31)) * _FACTOR
    # The smallest hash of each window, by minima over runs that grow; the low bits keep its place.
    least, reach, grams_held = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1, window - prefix + 1
    while reach < grams_held:
        step = min(reach, grams_held - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    at = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return np.stack([grams[at[first]].view(np.int64), first, np.diff(first, append=len(at)), at[first] - first], axis=1)


def tree_nodes(rows: np.ndarray) -> Callable[[int], np.ndarray]:
    """The tree of ``rows`` of words, as a function from a depth to the node that each row passes there.

    Rows in order lie as the leaves of the tree, and the node of two neighbours is as deep as their common beginning.
    """
    order = np.argsort(np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])

    def nodes(depth: int) -> np.ndarray:
        found = np.zeros(len(rows), np.int64)
        found[order[1:]] = np.cumsum(common < depth)
        return found

    return nodes


def repeated_windows(group: pa.Table, window: int, prefix: int) -> pa.Table:
    """For each suffix of a group, the windows around its anchor that also start in a smaller document."""
    words = pa.array([w for text in group["words"].to_pylist() for w in text.split()], pa.binary())
    codes = np.append(words.dictionary_encode().indices.to_numpy().astype(np.uint32) + 1, np.uint32(0))
    windows, before, doc_id = (group[c].to_numpy().astype(np.int64) for c in ("windows", "before", "doc_id"))
    ends = np.cumsum(windows + window - 1)
    anchor = (ends - windows - window + 1 + before)[:, None]
    after = anchor + np.arange(window)
    forward = tree_nodes(codes[np.where(after < ends[:, None], after, len(words))])
    ago = np.arange(1, window - prefix + 2)
    backward = tree_nodes(codes[np.where(ago <= before[:, None], anchor - ago, len(words))])
    repeated = np.zeros((len(group), window - prefix + 1), bool)
    for ahead in range(window - prefix + 1):  # words of the window before its anchor
        own = np.flatnonzero((before >= ahead) & (before - ahead < windows))
        passage = forward(window - ahead)[own] * len(group) + backward(ahead)[own]
        _, passage = np.unique(passage, return_inverse=True)
        first = np.full(len(own), np.iinfo(np.int64).max)
        np.minimum.at(first, passage, doc_id[own])
        repeated[own, before[own] - ahead] = first[passage] < doc_id[own]
    found = np.flatnonzero(repeated.any(axis=1))
    starts = [np.add.outer(group["starts"][i].values.to_numpy(), np.flatnonzero(repeated[i])).ravel() for i in found.tolist()]
    rows = group.select(["doc_id", "version"]).take(pa.array(found))
    return rows.append_column("starts", pa.array(starts, pa.list_(pa.int32())))


def cut_passages(batches: Iterator[pa.RecordBatch], window: int, prefix: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """The words around each wanted anchor, or with ``whole`` a digest of each of its windows.

    What a document repeats comes once, with all its places.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64())])
    if whole:
        schema = schema.append(pa.field("passage", pa.binary()))
    else:
        for name, kind in (("prefix", pa.int64()), ("windows", pa.int32()), ("before", pa.int32()), ("words", pa.binary())):
            schema = schema.append(pa.field(name, kind))
    schema = schema.append(pa.field("starts", pa.list_(pa.int32())))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    rows: list[tuple] = []
    for batch in batches:
        for row in range(len(batch)):
            key = batch["doc_id"][row].as_py(), batch["version"][row].as_py()
            words = batch["text"][row].as_py().split()
            anchors = find_anchors(words, window, prefix)
            anchors = anchors[np.isin(anchors[:, 0], batch["wanted"][row].values.to_numpy())]
            places: dict[tuple, list[int]] = {}
            for gram, start, windows, before in anchors.tolist():
                if whole:
                    for at in range(start, start + windows):
                        digest = hashlib.blake2b(b" ".join(words[at:at + window]), digest_size=16).digest()
                        places.setdefault((digest,), []).append(at)
                else:
                    passage = b" ".join(words[start:start + windows + window - 1])
                    places.setdefault((gram, windows, before, passage), []).append(start)
            rows += [(*key, *passage, starts) for passage, starts in places.items()]
            if len(rows) >= BATCH_ROWS:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """Remove every word that a window of ``window`` words covers which also starts in a smaller ``doc_id``.

    Words are runs without blanks, tabs and line ends, compared as they are. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one space), and
    ``kept_text``, which is null where nothing was removed.

    A null text has no words, and a text shorter than a window keeps all. Rows that repeat a ``doc_id`` are judged
    each by its own text and remove nothing from each other. A row without ``doc_id`` keeps all its words and removes
    none elsewhere. Other columns are ignored, and no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    key = ["doc_id", "version"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, grams, counts = [], [], [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                sizes.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                for held, found in zip((grams, counts), np.unique(find_anchors(words, window, prefix)[:, 0], return_counts=True), strict=True):
                    held.append(found)
            offsets = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
            anchors = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (grams, counts)], ["prefix", "n"])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, anchors)]
            yield pa.record_batch([*(batch.column(c) for c in key), *columns], [*key, "n_words", "kept_sha256", "anchors"])

    signed = docs.mapInArrow(sign, "doc_id long, version long, n_words long, kept_sha256 string, anchors array<struct<prefix:long,n:long>>")
    signed = stored(signed, "anchors")
    anchors = signed.select(*key, F.explode("anchors").alias("anchor")).select(*key, "anchor.*")
    shared = anchors.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n").alias("n"))
    crowded = F.col("n") > CROWDED
    shared = shared.filter("first < last").select("prefix", F.when(~crowded, F.col("prefix")).alias("short"), F.when(crowded, F.col("prefix")).alias("long"))
    wanted = anchors.join(shared, "prefix").groupBy(*key).agg(F.collect_set("short").alias("short"), F.collect_set("long").alias("long"))
    candidates = stored(docs.join(wanted, key), "candidates")

    def passages(prefixes: str, whole: bool) -> DataFrame:
        chosen = candidates.filter(F.size(prefixes) > 0).select(*key, "text", F.col(prefixes).alias("wanted"))
        return chosen.mapInArrow(lambda batches: cut_passages(batches, window, prefix, whole), WINDOW_SCHEMA if whole else SUFFIX_SCHEMA)

    n_groups = (anchors.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES + 1
    groups = passages("short", whole=False).groupBy(F.pmod("prefix", F.lit(n_groups)).alias("group"))
    in_trees = groups.applyInArrow(lambda group: repeated_windows(group, window, prefix), "doc_id long, version long, starts array<int>")
    windows = stored(passages("long", whole=True), "windows")
    first = windows.groupBy("passage").agg(F.min("doc_id").alias("first"))
    in_windows = windows.join(first, "passage").filter("first < doc_id").select(*key, "starts")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests, texts = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words, starts = text.split(), starts.values.to_numpy()
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                kept = np.cumsum(edges)[:-1] == 0
                texts.append(b" ".join(words[i] for i in np.flatnonzero(kept).tolist()))
                removed.append(len(words) - int(kept.sum()))
                digests.append(hashlib.sha256(texts[-1]).hexdigest())
            columns = [*(batch.column(c) for c in key), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, [*key, "n_removed", "left_sha256", "kept_text"])

    starts = in_trees.union(in_windows).groupBy(*key).agg(F.flatten(F.collect_list("starts")).alias("starts"))
    stripped = candidates.select(*key, "text").join(starts, key).mapInArrow(
        strip, "doc_id long, version long, n_removed long, left_sha256 string, kept_text string"
    )
    return signed.join(stripped.dropDuplicates(key), key, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("left_sha256", "kept_sha256").alias("kept_sha256"),
        "kept_text",
    )
