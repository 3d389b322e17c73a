"""Requests ranked by words and vectors, and phrase search, against scoring every chunk. All texts and vectors are made up."""

from __future__ import annotations

import json
import math
import random

import pytest

from servicebay.operators import search

WORDS = "oxygen sensor fuel pump level P0420 brake hose test".split()
CHUNKS = "relative_path string, chunk_index int, chunk_text string, document_type string, document_title string, model_number string"


@pytest.fixture(scope="module")
def index(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, k=rng.randint(0, 12))) for _ in range(60)]
    chunks = spark.createDataFrame([(f"d{k % 7}.pdf", k, t, "SERVICE_GUIDE", "Title", None) for k, t in enumerate(texts)], CHUNKS)
    built = search.build_index(chunks)
    return search.Index(*[search.materialize(t) for t in (built.chunks, built.postings, built.stats)]), dict(enumerate(texts))


def _vector(rng):
    return [float(rng.randint(-3, 3)) for _ in range(32)]


@pytest.mark.parametrize("query", ['"oxygen sensor"', 'pump "OXYGEN, sensor" "fuel"', '"sensor oxygen" test', 'level "fuel pump', '"" pump "?!"', '"oxygen sensor fuel" "pump', '"hose hose"', '"absent word" pump'])
def test_phrase_search_equals_reading_every_chunk(spark, index, query):
    index, texts = index
    phrases = [p.lower().replace(",", " ").replace("?!", "").split() for p in query.split('"')[1:-1:2]]

    def holds(text, phrase):
        words = text.lower().replace(",", " ").split()
        return any(words[k:k + len(phrase)] == phrase for k in range(len(words) + 1))

    allowed = {k for k, t in texts.items() if all(holds(t, p) for p in phrases if p)}
    ranked = search.top_hits(index, search.query_terms(spark, query), 100)
    want = [(r.relative_path, r.chunk_index, r.score) for r in sorted(ranked.collect()) if r.chunk_index in allowed][:3]
    got = search.search_phrases(spark, index, search.term_positions(index.chunks), query)
    assert [(r.relative_path, r.chunk_index, r.score) for r in sorted(got.collect())] == want
