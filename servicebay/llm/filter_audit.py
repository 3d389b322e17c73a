"""How the filters of a corpus overlap: what each removes in every order, and its fair share.

Whether a document falls depends only on the set of filters that it fails, so the corpus shrinks to a
count for each such set, 32 for five filters. From these follows what every coalition of filters removes
together. The differences between growing coalitions are the removals of each step of every order. The
Shapley value of a filter, its mean removal over all orders, is the least-squares fit of one number for
each filter to the coalitions' removals, weighted by the Shapley kernel and bound to add up to what all
filters remove. The fit is solved in fractions, so the values are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_checks(text: Column) -> dict[str, Column]:
    """Failure conditions by filter: short, repetitive, upper-case and symbol-laden texts."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by ``part`` and ``failed``, a bit for each filter that they fail.

    The last bit stands for copies. All documents with equal texts fail the same other filters, so the
    copies are what remains of all documents without the first of each text, and none is looked up.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(check, 1 << k).otherwise(0) for k, check in enumerate(text_checks(text).values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    checked = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    checked = stored(checked.join(known, "doc_id", "left"), "checked")

    def counted(rows: DataFrame, copies: int, sign: int) -> DataFrame:
        return rows.groupBy("part", (F.col("failed") + copies).alias("failed")).agg(
            (sign * F.count(F.lit(1))).alias("documents"), *[(sign * F.count_if(c)).alias(c) for c in ("good", "toxic")]
        )

    copy = 1 << len(text_checks(text))
    first = checked.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first"))
    first = stored(first.select("first.*"), "first-documents")
    cells = counted(checked, copy, 1).union(counted(first, copy, -1)).union(counted(first, 0, 1))
    return cells.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])


def shapley_values(removed: list[int], n: int) -> list[Fraction]:
    """Each of ``n`` players' share of ``removed[all]``, given the value of every coalition as a bit set."""
    everyone = (1 << n) - 1
    weight = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in range(1, everyone) for k in [s.bit_count()]}
    # Normal equations with a multiplier for the sum of all shares, one row [coefficients, right side] each.
    rows = [
        [*(sum((w for s, w in weight.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)), Fraction(1)]
        + [sum((w * removed[s] for s, w in weight.items() if s >> i & 1), Fraction(0))]
        for i in range(n)
    ]
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(removed[everyone])])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [row[-1] for row in rows[:n]]


def audit_part(part: str, cells: list[dict], filters: str) -> list[tuple]:
    """The rows of one part: every order of ``filters`` and every step, from the counts by failed filters."""
    coalitions = range(1 << len(filters))
    removed, good, toxic = ([sum(c[name] for c in cells if c["failed"] & s) for s in coalitions] for name in COUNTS)
    total = sum(c["documents"] for c in cells)
    only = {c["failed"]: c["documents"] for c in cells}
    shares = [int(factorial(len(filters)) * v) for v in shapley_values(removed, len(filters))]
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here = removed[after] - removed[before]
            lost = [x[after] - x[before] for x in (good, toxic)]
            name = "".join(filters[i] for i in order)
            rows.append((part, name, step, total - removed[after], here, removed[1 << k] - here, only.get(1 << k, 0), *lost, shares[k]))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id``, ``quality`` and ``toxic``.
    Other columns are ignored. Filters A to D are those of ``text_checks``, and E drops texts that a smaller
    ``doc_id`` also has. Returns one row per ``part`` (the language, empty if null), ``filter_order`` and
    ``step``: documents ``kept`` after the step, ``removed`` in it, ``redundant`` (they fail its filter but
    went earlier), ``unique_fails`` (they fail no other filter), good and toxic documents removed, and
    ``shapley``, the filter's removals summed over all orders.

    A null text counts as empty. Of rows that repeat a ``doc_id`` and its text, one counts as the first and the
    others as copies; a null ``doc_id`` counts as the smallest. Labels of a repeated ``doc_id`` are joined by OR.
    No documents give no rows.
    """
    filters = "".join(text_checks(F.lit(""))) + "E"
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = zip(*audit_part(row["part"], row["cells"], filters), strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return cells.mapInArrow(audit, AUDIT_SCHEMA)
