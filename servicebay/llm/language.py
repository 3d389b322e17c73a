"""Language identification with averaged subword embeddings.

A document is the average of the embeddings of its subwords, hashed into a fixed number of buckets,
followed by a linear softmax. Embeddings and softmax are trained together by stochastic gradient
descent on a bounded sample. As both are linear, prediction needs only their product: one weight for
each bucket and language.

The softmax must choose a known language and is often sure of it for texts in another one. Whether a
text is in any of them is therefore judged by how usual its subwords are in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
#: So many subwords of usual frequency are added to every text, as a few unusual ones prove nothing.
BENEFIT_OF_DOUBT = 20
#: Digits and signs belong to no language and count as spaces.
_SPACED = np.array([32 if b < 97 or 122 < b < 128 else b for b in range(256)], np.uint8)


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur: four-byte runs of the lower-cased text that no space interrupts.

    A space may begin or end a run, so beginnings and endings of words have subwords of their own.
    """
    b = _SPACED[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    inside = (b[1:-2] > 32) & (b[2:-1] > 32)
    runs = b[:-3] | b[1:-2].astype(np.uint32) << 8 | b[2:-1].astype(np.uint32) << 16 | b[3:].astype(np.uint32) << 24
    return np.bincount((runs[inside] * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` and ``usual`` have a row for each bucket and a column for each language.

    ``usual`` is the logarithm of the bucket's share in the language, compared with that of a typical known text.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    least_usual: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is rejected as none of the known languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = subword_counts(text)
        seen = np.flatnonzero(counts)
        logits = counts[seen] @ self.weights[seen] / max(1, counts.sum()) + self.bias
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        familiar = (counts[seen] @ self.usual[seen]).max() / (counts.sum() + BENEFIT_OF_DOUBT)
        return self.languages[best], score, bool(familiar < self.least_usual)


@dataclass(frozen=True)
class Profiles:
    """Each text's buckets and their shares of its subwords, one text after the other; text k starts at ``starts[k]`` and has ``totals[k]`` subwords."""

    starts: np.ndarray
    buckets: np.ndarray
    shares: np.ndarray
    totals: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def block(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that occur in a few texts, and a matrix of their shares."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        at = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        seen = np.flatnonzero(np.bincount(self.buckets[at], minlength=BUCKETS))
        x = np.zeros((len(rows), len(seen)), np.float32)
        x[np.repeat(np.arange(len(rows)), sizes), np.searchsorted(seen, self.buckets[at])] = self.shares[at]
        return seen, x

    def times(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The product of the texts' shares with a matrix that has a row for each bucket."""
        blocks = (self.block(part) for part in np.array_split(rows, len(rows) // 32 + 1))
        return np.concatenate([x @ matrix[seen] for seen, x in blocks])


def train(x: Profiles, y: np.ndarray, languages: list[str], size: int = 16, epochs: int = 10) -> LanguageModel:
    """Fit embeddings and softmax to the texts ``x``, calibrating on every fifth row.

    The softmax is scaled so that its probabilities fit the rows kept for calibration best.
    """
    rng = np.random.default_rng(0)
    check = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.ones(len(x), bool)
    rows = np.flatnonzero(~check) if len(x) >= 50 else np.arange(len(x))
    embed = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    head, bias = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    share = np.bincount(y, minlength=len(languages)) / len(y)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            seen, own = x.block(batch)
            hidden = own @ embed[seen]
            p = _softmax(hidden @ head + bias)
            p[np.arange(len(batch)), y[batch]] -= 1
            p /= (len(batch) * len(languages) * np.maximum(share[y[batch]], 1e-6))[:, None]  # each language counts alike
            back = p @ head.T
            head -= rate * hidden.T @ p
            bias -= 0.1 * rate * p.sum(0)
            embed[seen] -= 200 * rate * own.T @ back
    logits, own = x.times(embed, np.flatnonzero(check)) @ head + bias, y[check]
    scale = min(2.0 ** np.arange(-4, 5), key=lambda s: -np.log(_softmax(s * logits)[np.arange(len(own)), own] + 1e-9).sum())
    usual, least = familiarity(x, y, rows, np.flatnonzero(check), len(languages))
    return LanguageModel(languages, (scale * embed @ head).astype(np.float32), (scale * bias).astype(np.float32), usual, least)


def familiarity(x: Profiles, y: np.ndarray, rows: np.ndarray, check: np.ndarray, languages: int) -> tuple[np.ndarray, float]:
    """How usual each bucket is in each language, learned from ``rows``, and the limit below which a text is in none.

    The texts ``check`` are compared with all languages and, as if their own had been left out, with the
    others alone. The limit lies halfway between what all but a few reach with their own language
    and what only a few reach without it.
    """
    usual = np.zeros((BUCKETS, languages), np.float32)
    for k in range(languages):
        for part in np.array_split(own := rows[y[rows] == k], len(own) // 32 + 1):
            seen, shares = x.block(part)
            usual[seen, k] += shares.sum(0) / len(own)
    usual = np.log(usual + np.float32(1e-5))
    found = x.times(usual, check)
    typical = np.median(found.max(1))
    weight = x.totals[check] / (x.totals[check] + BENEFIT_OF_DOUBT)
    found = (found - typical) * weight[:, None]
    known = np.quantile(found.max(1), 0.005)
    found[np.arange(len(check)), y[check]] = np.log(1e-5) - typical  # a text without any known subword
    return usual - typical, float(known + min(known, np.quantile(found.max(1), 0.98))) / 2


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most about ``sample_rows`` rows, as many of each language.

    Rows without text, letters or language are left out. Without any other row the model knows no
    language and rejects every text.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), np.zeros((BUCKETS, 0), np.float32), 0.0)
    share = F.create_map(*(F.lit(v) for k in languages for v in (k, min(1.0, sample_rows / len(languages) / counts[k]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [subword_counts(t) for t in batch.column("text").to_pylist()]
            seen = [np.flatnonzero(c) for c in counts]
            found = [pa.array(seen, pa.list_(pa.int32())), pa.array([c[s] for c, s in zip(counts, seen, strict=True)], pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), *found], ["doc_id", "lang", "seen", "n"])

    kinds = f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, lang string, seen array<int>, n array<int>"
    rows = labelled.filter(drawn).mapInArrow(features, kinds).toArrow().sort_by("doc_id")
    seen, n = rows["seen"].combine_chunks(), rows["n"].combine_chunks()
    sizes = seen.value_lengths().to_numpy()
    counts = n.flatten().to_numpy().astype(np.float32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    totals = np.bincount(np.repeat(np.arange(len(sizes)), sizes), counts, len(sizes))
    x = Profiles(starts, seen.flatten().to_numpy(), (counts / np.repeat(totals, sizes)).astype(np.float32), totals)
    return train(x, np.array([languages.index(v) for v in rows["lang"].to_pylist()]), languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability) and ``rejected`` for every row.

    A null text, or one without a letter, is ``und`` with score 0 and rejected. Only ``doc_id`` and the
    columns added are returned; the prediction reads nothing but the whole ``text``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {doc_id}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is not rejected."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.predict(t)[2] for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
