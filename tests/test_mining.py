"""Frequent part sets and rules checked against a brute-force count."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from table_helpers import ODD, SMALL
from servicebay.operators import mining
from servicebay.sources.tables import read_table


def _brute_force(spark, folder):
    tx = [set(r.items) for r in mining.part_transactions(read_table(spark, folder, "service")).collect()]
    t = len(tx)
    need = mining.MIN_SUPPORT * t
    counts = Counter()
    for items in tx:
        for k in range(1, min(len(items), 4) + 1):
            for combo in combinations(sorted(items), k):
                counts[combo] += 1
    return t, {k: v for k, v in counts.items() if v >= need}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_itemsets_and_rules(spark, folder):
    t, expected = _brute_force(spark, folder)
    svc = read_table(spark, folder, "service")
    got = {tuple(r.items): r for r in mining.frequent_itemsets(svc).collect()}
    assert {k: r.support for k, r in got.items()} == expected
    for k, r in got.items():
        assert r.size == len(k) and abs(r.support_fraction - r.support / t) < 1e-12
    rules = mining.association_rules(svc).collect()
    seen = set()
    for r in rules:
        s = tuple(sorted(r.antecedent + [r.consequent]))
        conf = expected[s] / expected[tuple(r.antecedent)]
        assert r.support == expected[s] and abs(r.confidence - conf) < 1e-9 and conf >= mining.MIN_CONFIDENCE
        assert abs(r.lift - conf / (expected[(r.consequent,)] / t)) < 1e-9
        seen.add((tuple(r.antecedent), r.consequent))
    want = {
        (tuple(x for x in s if x != y), y)
        for s in expected if len(s) >= 2 for y in s
        if expected[s] / expected[tuple(x for x in s if x != y)] >= mining.MIN_CONFIDENCE
    }
    assert seen == want
