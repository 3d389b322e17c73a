"""Removal of repeated passages against comparing all windows. All documents are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from servicebay.llm import repeated_passages


def by_comparing(docs, window):
    first = {}
    split = [(d, re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())) for d, t in docs]
    for doc_id, words in split:
        for k in range(len(words) - window + 1):
            passage = tuple(words[k:k + window])
            first[passage] = min(doc_id, first.get(passage, doc_id))
    out = []
    for doc_id, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < doc_id:
                gone |= set(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(4 if seed % 2 else 60)] + ["Wörter", "\x1c", "漢字 x"]
    passages = [rng.choices(vocabulary, k=rng.randint(5, 30)) for _ in range(6)]
    out: list[str | None] = [None, "", " \t", "w1", " ".join(["w1"] * 40), " ".join(["w1"] * 41)]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(0, 20))
        for _ in range(rng.randint(0, 3)):
            words += rng.choice(passages) + rng.choices(vocabulary, k=rng.randint(0, 9))
        out.append(rng.choice(["  ", "\n", " "]).join(words))
    return out + out[10:14]


@pytest.mark.parametrize(("seed", "window", "prefix", "crowded"), [(1, 6, 2, 1000), (2, 6, 2, 3), (3, 9, 3, 0), (4, 12, 8, 1000), (5, 5, 5, 4)])
def test_removed_words_equal_comparing_all_windows(spark, monkeypatch, seed, window, prefix, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", 20)
    docs = list(enumerate(texts(seed)))
    random.Random(seed).shuffle(docs)
    given = spark.createDataFrame([(*d, "made up", 0) for d in docs], "doc_id long, text string, version string, start int")
    rows = repeated_passages.remove_repeated_passages(given, window, prefix).collect()
    assert sorted(tuple(r)[:4] for r in rows) == by_comparing(docs, window)
    for r in rows:
        assert r.kept_text is None or hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256


def test_repeated_ids_null_ids_and_no_rows(spark):
    schema, text = "doc_id long, text string", " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (1, text + " end"), (2, text), (None, text)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 60, 0), (1, 60, 0), (1, 60, 0), (1, 61, 0), (2, 60, 60)]
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
