"""The filter audit against running the filters in every order. All documents are made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from servicebay.llm import filter_audit

LONG = " ".join(f"word{k}" for k in range(250))
TEXTS = [
    None, "", "short", "short", LONG, LONG, LONG, LONG + " $", "same " * 300, LONG.upper(), LONG.upper() + " #", LONG + " one", LONG + " |",
    "short & Upper CASE", "same " * 300, "word " * 130 + LONG[:600], "\x1c " + LONG,
]


def fails(text: str, smaller: set[str]) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in smaller,
    }


def by_running(docs, labels):
    rows, smaller = [], set()
    for doc_id, text, lang in sorted(docs, key=lambda d: d[0]):
        rows.append((lang or "", fails(text or "", smaller), labels.get(doc_id, (0, 0))))
        smaller.add(text or "")
    out = set()
    for part in {r[0] for r in rows}:
        own, removed_in_all = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                failing = sum(r[1][f] for r in own)
                only = sum(r[1][f] and sum(r[1].values()) == 1 for r in own)
                removed_in_all[f] += len(gone)
                lost = [sum(r[2][k] == 1 for r in gone) for k in (0, 1)]
                steps.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), only, *lost))
        out |= {(*s, removed_in_all[s[1][s[2] - 1]]) for s in steps}
    return out


def test_audit_equals_running_every_order(spark):
    docs = [(k, t, [None, "en", "de", ""][k % 4]) for k, t in enumerate(TEXTS * 2)]
    labels = {k: (k % 2, int(k % 3 == 0)) for k in range(0, 30, 2)}
    given = spark.createDataFrame([(*d, "made up") for d in docs], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(given, marks).collect()
    assert len(rows) == 3 * 600
    assert {tuple(r) for r in rows} == by_running(docs, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, LONG, "en")] * 3, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_filters(docs, labels).filter("filter_order = 'ABCDE' and step = 5").first()
    assert (row.kept, row.removed, row.shapley) == (1, 2, 240)


@pytest.mark.parametrize("n", [2, 3, 5])
def test_shapley_values_are_means_over_all_orders(n):
    removed = [(s * 7919) % 101 for s in range(1 << n)]
    removed[0] = 0
    total = [0] * n
    for order in permutations(range(n)):
        before = 0
        for k in order:
            total[k] += removed[before | 1 << k] - removed[before]
            before |= 1 << k
    orders = len(list(permutations(range(n))))
    assert [v * orders for v in filter_audit.shapley_values(removed, n)] == total
