"""Spelling variants of words, found through rare pairs of letters.

Two words that differ by one letter share nearly all their bigrams. Each word's grams are put in one
global order, rarest first, and its first three make its gram prefix. Of these, dynamic programming
chooses two that don't overlap and are rarest together: the pivots. One edit touches at most one pivot.
So it lies behind the first, and the words agree up to that pivot's end, or it lies before the second, and
they agree from that pivot on. Each word's two pivots are therefore looked up, with the letters before or
after them, among the grams of the other words' prefixes, and only the pairs found are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every word has three grams in its prefix, so that two of them don't overlap.
PREFIX = 3


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and each run of Latin letters of its text, with A to Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def gram_keys(word: str, rank: dict[str, int]) -> tuple[list[str], list[str]]:
    """Keys to look up for ``word``, and keys under which others find it.

    A key is ``<`` with the letters up to a gram's end, or ``>`` with those from its start.
    """
    grams = [(rank[word[i:i + 2]], i) for i in range(len(word) - 1)]
    limit = sorted(grams)[PREFIX - 1][0]
    prefix = [(i, r) for r, i in grams if r <= limit]
    prefix.sort()
    # The cheapest pair of grams that don't overlap: ``first`` is the cheapest one that ends before ``i``.
    best, first, waiting = None, None, []
    for i, r in prefix:
        waiting.append((r, i))
        while waiting and waiting[0][1] <= i - 2:
            first = min(waiting.pop(0), first or (len(rank), 0))
        if first and (best is None or first[0] + r < best[0]):
            best = (first[0] + r, first[1], i)
    _, a, b = best
    return ["<" + word[:a + 2], ">" + word[b:]], [k for i, _ in prefix for k in ("<" + word[:i + 2], ">" + word[i:])]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` holds each ``word`` once; words of fewer than four letters are left out.
    """
    words = vocabulary.filter(F.length("word") >= 4).select("word")
    letters = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = words.select(F.explode(letters).alias("gram")).groupBy("gram").count()
    # At most the square of the alphabet, some 8,000 grams for Latin letters.
    rank = {r.gram: k for k, r in enumerate(counts.orderBy("count", "gram").collect())}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_keys(w, rank) for w in batch.column("word").to_pylist()]
            yield pa.record_batch(
                [batch.column("word"), pa.array([p for p, _ in found], kind), pa.array([x for _, x in found], kind)], ["word", "pivots", "prefix"]
            )

    kind = pa.list_(pa.string())
    keyed = stored(words.mapInArrow(keys, "word string, pivots array<string>, prefix array<string>"), "gram-keys")
    asked = keyed.select(F.col("word").alias("a"), F.length("word").alias("length"), F.explode("pivots").alias("key"))
    held = keyed.select(F.col("word").alias("b"), F.explode("prefix").alias("key"), F.length("word").alias("n"))
    held = held.select("b", "key", F.explode(F.array(F.col("n") - 1, F.col("n"), F.col("n") + 1)).alias("length"))
    pairs = asked.join(held, ["key", "length"]).filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form`` from word to word (null ends it).

    Each pass doubles the steps that a word looks ahead.
    """
    ahead = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(ahead.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        if after.filter("moved").isEmpty():
            return after.select("word", "root")
        ahead = after.select("word", "root")


def group_spellings(words: DataFrame, least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """For each frequent word the more frequent one that it is probably a misspelling of.

    ``words`` has one row per occurrence, as ``words_of`` gives them. Words count from ``least_letters`` letters and
    ``least_count`` occurrences. Returns ``word``, ``form`` (of the words one letter away the most frequent, ties by
    letters, if it is ``factor`` times as frequent, else null), ``root`` (the end of the chain of forms, or the
    word itself), ``n`` (occurrences), ``n_near`` (words one letter away) and ``form_n``.

    Null words are left out, and no words give no rows. Repeated documents count as often as they occur.
    """
    counts = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counts.filter(F.col("n") >= least_count), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    near = both.join(vocabulary.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )

    def if_frequent(value: Column) -> Column:
        return F.when(-F.col("best.n") >= factor * F.col("n"), value)

    found = vocabulary.join(near, "word", "left").select(
        "word",
        if_frequent(F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        if_frequent(-F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "forms")
    return found.join(follow_forms(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
