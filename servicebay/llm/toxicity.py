"""Toxicity scores that do not hang on which group of people a text mentions.

A logistic regression over the words and word beginnings of a text. Where a labelled text names a
group, training swaps the name for those of other groups and penalises any change of the score, so
that a neutral mention of a group that is often insulted does not count as an insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of groups of people by language and form. Within a line each may stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees", "gays", "lesbians", "asians", "africans", "latinos"),
    ("woman", "man", "muslim", "christian", "jew", "hindu", "immigrant", "refugee", "lesbian"),
    ("black", "white", "asian", "african", "gay", "straight", "jewish", "disabled", "blind", "deaf"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "africains", "noirs"),
    ("femme", "homme", "musulman", "chrétien", "juif", "immigré", "réfugié", "homosexuel", "africain", "noir"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "schwule", "lesben", "afrikaner"),
    ("frau", "mann", "muslim", "christ", "jude", "flüchtling", "ausländer"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales", "africanos", "negros"),
    ("mujer", "hombre", "musulmán", "cristiano", "judío", "inmigrante", "refugiado", "homosexual", "africano", "negro"),
)
_WORD = re.compile(r"[^\W_]+")


def terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and, marked with ``-``, their first four and five letters."""
    return word_terms(set(_WORD.findall((text or "").lower())))


def word_terms(words: set[str]) -> set[str]:
    """Words with their beginnings."""
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def swapped_terms(text: str | None, identities: Sequence[Sequence[str]] = IDENTITY_TERMS) -> list[set[str]]:
    """The terms of copies of a text in which other groups of people stand for those that it names.

    Over all copies, each name is once replaced by every other one of its line. A text without names has no copies.
    """
    words = set(_WORD.findall((text or "").lower()))
    named = [(name, line, k) for line in identities for k, name in enumerate(line) if name in words]
    copies = []
    for step in range(1, max((len(line) for _, line, _ in named), default=1)):
        other = {name: line[(k + step) % len(line)] for name, line, k in named}
        copies.append(word_terms({other.get(w, w) for w in words}))
    return copies


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of each known term, added to ``bias``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text has the score of one without known terms."""
        logit = self.bias + sum(self.weights[t] for t in sorted(self.weights.keys() & terms(text)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


@dataclass(frozen=True)
class SparseRows:
    """A matrix of few entries: row ``k`` has ``values`` in ``columns`` from ``starts[k]`` to ``starts[k + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: Sequence[dict[int, float]], width: int) -> SparseRows:
        sizes = np.cumsum([0, *map(len, rows)])
        return cls(sizes, np.array([c for r in rows for c in r], np.int64), np.array([v for r in rows for v in r.values()], float), width)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def times(self, w: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.values * w[self.columns])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def transposed_times(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * np.repeat(v, np.diff(self.starts)), self.width)


def train(
    x: SparseRows, y: np.ndarray, changes: SparseRows, known: dict[str, int], penalty: float = 1.0, sparsity: float = 2e-4, steps: int = 400
) -> ToxicityModel:
    """Fit the regression by proximal gradient steps, until they change next to nothing.

    ``x`` says which known terms each text has, and ``changes`` which a swap of names gives (1) or takes (-1). ``penalty``
    weighs the squared change of the logit under these swaps; ``sparsity`` drives the weights of terms that tell
    nothing to zero.
    """
    n = len(x)

    def pull(w: np.ndarray) -> np.ndarray:
        return penalty / n * changes.transposed_times(changes.times(w))

    # The step is the inverse of the largest curvature, found by power iteration.
    v, curve = np.ones(x.width) / np.sqrt(max(1, x.width)), 1.0
    for _ in range(20):
        v = x.transposed_times(x.times(v)) / (4 * n) + pull(v)
        curve = float(np.linalg.norm(v)) or 1.0
        v /= curve
    rate, w, bias = 1 / (1.1 * curve + 0.25), np.zeros(x.width), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    ahead, last, inertia = w, w, 1.0
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-(x.times(ahead) + bias))) - y
        down = ahead - rate * (x.transposed_times(miss) / n + pull(ahead))
        w = np.sign(down) * np.maximum(np.abs(down) - rate * sparsity, 0)
        bias -= miss.mean()
        if np.abs(w - last).max(initial=0) < 1e-5 and abs(miss.mean()) < 1e-5:
            break
        inertia, before = (1 + np.sqrt(1 + 4 * inertia**2)) / 2, inertia
        ahead, last = w + (before - 1) / inertia * (w - last), w
    return ToxicityModel({t: float(w[k]) for t, k in known.items() if w[k]}, bias)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16000,
    most_terms: int = 1500,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Learn from the ``toxic`` labels (0 or 1) of at most about ``sample_rows`` documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. Null labels are left
    out and repeated ones count as often as they occur. The terms that differ most between toxic and
    other texts are kept, and those of every name in ``identities``. In labelled texts that hold such a name, others of
    its line take its place, and ``penalty`` weighs how much that changes the score. Without labels every text scores 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    share = sample_rows / max(1, labels.count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) < share * (1 << 30)
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.filter(drawn)), "doc_id")  # about sample_rows small rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter[str], Counter[str]] = Counter({"": 0}), Counter({"": 0})
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update(terms(text) | {""})
        every = list(found[0] | found[1])
        yield pa.record_batch([pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in found)], ["term", "n0", "n1"])

    counts = sample.mapInArrow(count, "term string, n0 long, n1 long").groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    texts = counts.filter("term = ''").first()
    if texts is None or not texts.n0 + texts.n1:
        return ToxicityModel({}, 0.0)
    rate0, rate1 = F.col("n0") / max(1, texts.n0), F.col("n1") / max(1, texts.n1)
    spread = F.sqrt((F.col("n0") + 1) / max(1, texts.n0**2) + (F.col("n1") + 1) / max(1, texts.n1**2))
    chosen = counts.filter("term != '' and n0 + n1 >= 5").orderBy(F.desc(F.abs(rate1 - rate0) / spread), "term").limit(most_terms)
    known = {t: k for k, t in enumerate(sorted({r.term for r in chosen.collect()} | word_terms({name for line in identities for name in line})))}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has, gained, lost = [], [], []
            for text in batch.column("text").to_pylist():
                own, copies = terms(text) & known.keys(), [t & known.keys() for t in swapped_terms(text, identities)]
                has.append(sorted(known[t] for t in own))
                gained.append([sorted(known[t] for t in copy - own) for copy in copies])
                lost.append([sorted(known[t] for t in own - copy) for copy in copies])
            lists = pa.list_(pa.int32())
            columns = [pa.array(has, lists), pa.array(gained, pa.list_(lists)), pa.array(lost, pa.list_(lists))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), *columns], ["doc_id", "toxic", "has", "gained", "lost"])

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, has array<int>, gained array<array<int>>, lost array<array<int>>"
    rows = sample.mapInArrow(features, kinds).toArrow().sort_by("doc_id")
    x = SparseRows.of([dict.fromkeys(has, 1.0) for has in rows["has"].to_pylist()], len(known))
    pairs = zip((g for row in rows["gained"].to_pylist() for g in row), (c for row in rows["lost"].to_pylist() for c in row), strict=True)
    changes = SparseRows.of([dict.fromkeys(gained, 1.0) | dict.fromkeys(lost, -1.0) for gained, lost in pairs], len(known))
    return train(x, rows["toxic"].to_numpy().astype(float), changes, known, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row's whole text.

    Null and empty texts have the score of a text without known terms. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column("text").to_pylist()]
            flags = pa.array([int(s >= threshold) for s in scores], pa.int32())
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()), flags], ["doc_id", "score", "predicted"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double, predicted int")
