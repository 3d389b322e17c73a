"""Spelling groups against comparing all words. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from servicebay.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def by_comparing(counts: dict[str, int]) -> set[tuple]:
    forms, out = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        out[w] = (n, len(others), counts[best] if forms[w] else None)
    rows = set()
    for w, numbers in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, *numbers))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnopqrstuvwxyzßÿ"])
def test_groups_equal_comparing_all_words(spark, letters):
    rng = random.Random(letters)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(6, 12)))
        counts[word] = rng.choice([5, 40, 300, 2000])
        for _ in range(4):
            k = rng.randrange(len(word))
            counts.setdefault(rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1:]]), rng.choice([3, 5, 60]))
    words = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string").selectExpr("1L as doc_id", "text", "text as word")
    found = spelling.group_spellings(spelling.words_of(words)).collect()
    assert {tuple(r) for r in found} == by_comparing({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert len(found) == len({r.word for r in found})


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ naïve×2 漢字 o'NEIL"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Été", "ÉtÉ", "naïve×", "o", "neil"]


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.group_spellings(spelling.words_of(docs)).count() == 0


def test_chains_of_forms_end_at_the_last_word(spark):
    forms = spark.createDataFrame([(f"w{k:02}", f"w{k + 1:02}" if k < 20 else None) for k in range(21)], "word string, form string")
    assert {r.root for r in spelling.follow_forms(forms).collect()} == {"w20"}
