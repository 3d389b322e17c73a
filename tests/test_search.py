"""Chunking, index build and BM25 search against brute-force Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

import stagewriter
from pyspark.sql import functions as F
from table_helpers import SMALL

from servicebay.functions.chunking import split_text
from servicebay.operators import search
from servicebay.plans import documents as jobs
from servicebay.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


# --- chunking ---------------------------------------------------------------


@pytest.mark.parametrize(
    "text,size,overlap,expected",
    [
        ("aaa bbb ccc ddd", 10, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
        ("abcdefghijkl", 5, 2, ["abcde", "defgh", "ghijk", "jkl"]),
        ("# A\nxx\n# B\nyy", 8, 0, ["# A\nxx", "# B\nyy"]),
        ("short", 1500, 200, ["short"]),
        (None, 1500, 200, []),
        ("", 1500, 200, []),
        (" \n\t ", 1500, 200, []),
    ],
)
def test_hand_cases(text, size, overlap, expected):
    assert split_text(text, size, overlap) == expected


MARKDOWN = ("\n# ", "\n## ", "\n### ", "\n#### ", "\n##### ", "\n###### ", "\n```", "\n---", "\n\n", "\n", " ")


def _atoms(piece, size, seps=MARKDOWN):
    if len(piece) <= size:
        return [piece]
    for i, sep in enumerate(seps):
        cuts = [j for j in range(1, len(piece)) if piece.startswith(sep, j)]
        if cuts:
            bounds = [0, *cuts, len(piece)]
            out = []
            for a, b in zip(bounds, bounds[1:]):
                out += _atoms(piece[a:b], size, seps[i + 1 :])
            return out
    return list(piece)


def offset_chunks(text, size, overlap):
    """Chunks by atom end offsets: each chunk ends at the largest offset within size of its start."""
    if text is None or not text.strip(" \t\n\r\x0b\x0c"):
        return []
    offs = [0]
    for a in _atoms(text, size):
        offs.append(offs[-1] + len(a))
    out, start, prev_end = [], 0, 0
    while True:
        end = max(o for o in offs if start < o <= start + size)
        fresh = text[max(start, prev_end) : end]
        if fresh.strip(" \t\n\r\x0b\x0c") and text[start:end].strip(" \t\n\r\x0b\x0c"):
            out.append(text[start:end].strip(" \t\n\r\x0b\x0c"))
        if end == len(text):
            return out
        nxt = offs[offs.index(end) + 1]
        start = min(o for o in offs if o >= end - overlap and o >= nxt - size and o <= end)
        prev_end = end


def test_documents_match_offset_oracle(spark):
    got = {}
    for r in jobs.text_chunks(spark, SMALL).collect():
        got.setdefault(r.doc_id, []).append((r.chunk_index, r.chunk_text))
    docs = read_table(spark, SMALL, "documents").select("doc_id", "text").collect()
    for d in docs:
        want = offset_chunks(d.text, 1500, 200)
        have = [t for _, t in sorted(got.get(d.doc_id, []))]
        assert have == want, d.doc_id
    assert sum(len(v) for v in got.values()) == 2340


@settings(max_examples=300, deadline=None)
@given(
    st.text(alphabet=st.sampled_from(list("ab \n#-`é")), max_size=300),
    st.integers(min_value=2, max_value=40),
    st.data(),
)
def test_chunk_properties(text, size, data):
    overlap = data.draw(st.integers(min_value=0, max_value=size - 1))
    chunks = split_text(text, size, overlap)
    for c in chunks:
        assert 0 < len(c) <= size
        assert c == c.strip(" \t\n\r\x0b\x0c")
    assert chunks == offset_chunks(text, size, overlap)


# --- index and ranking ------------------------------------------------------


@pytest.fixture(scope="module")
def small_index(spark):
    tables = jobs.build_document_tables(spark, stagewriter.write(spark, SMALL))
    chunks = spark.read.parquet(tables.chunks).collect()
    return tables, chunks


def _toks(text):
    return TOKEN.findall(text.lower())


def test_postings_match_brute_force(spark, small_index):
    tables, chunks = small_index
    index = search.read_index(spark, tables.index)
    want = set()
    for c in chunks:
        toks = _toks(c.chunk_text)
        for term, tf in Counter(toks).items():
            want.add((term, c.relative_path, c.chunk_index, tf, len(toks)))
    got = {tuple(r) for r in index.postings.collect()}
    assert got == want
    stats = index.stats.first()
    assert stats.chunks == len(chunks) and stats.total_tokens == sum(len(_toks(c.chunk_text)) for c in chunks)


def _round9(x):
    return Decimal(repr(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def brute_force(chunks, query, limit, keep=lambda c: True):
    terms = set(_toks(query))
    docs = [(c, Counter(_toks(c.chunk_text)), len(_toks(c.chunk_text))) for c in chunks]
    n = len(docs)
    avgdl = sum(d[2] for d in docs) / n
    dfs = {t: sum(1 for d in docs if t in d[1]) for t in terms}
    scored = []
    for c, tf, dl in docs:
        if not keep(c):
            continue
        parts = []
        for t in terms:
            if tf[t]:
                idf = math.log(1.0 + (n - dfs[t] + 0.5) / (dfs[t] + 0.5))
                parts.append(_round9(idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * dl / avgdl))))
        if parts:
            scored.append((-sum(parts), c.relative_path, c.chunk_index, c))
    scored.sort(key=lambda s: s[:3])
    return [(i + 1, s[1], s[2], -s[0]) for i, s in enumerate(scored[:limit])]


@pytest.mark.parametrize(
    "query,limit",
    [(search.DEFAULT_QUERY, 3), ("coolant", 10), ("Kühlmittel serpentine belt", 5), ("zzzz-nothing", 3)],
)
def test_topk_matches_brute_force(spark, small_index, query, limit):
    tables, chunks = small_index
    got = jobs.search_topk(spark, tables.index, query, limit).collect()
    assert [(r.rank, r.relative_path, r.chunk_index, r.score) for r in got] == brute_force(chunks, query, limit)


def test_filter_applies_before_limit(spark, small_index):
    tables, chunks = small_index
    got = jobs.search_filtered(spark, tables.index).collect()
    def keep(c):
        return c.model_number == "T4000" and c.document_type == "SERVICE_GUIDE"

    want = brute_force(chunks, search.DEFAULT_QUERY, 3, keep)
    assert [(r.rank, r.relative_path, r.chunk_index, r.score) for r in got] == want
    assert all(r.model_number == "T4000" for r in got)


def classify(body):
    """The first problem of a request body, or None; with its query, columns and limit."""
    try:
        v = json.loads(body)
    except (ValueError, TypeError):
        return "MALFORMED", None
    if not isinstance(v, dict):
        return "MALFORMED", None
    q = v.get("query")
    if not isinstance(q, str) or not q.strip():
        return "BAD_QUERY", None
    cols = v.get("columns")
    if (
        not isinstance(cols, list)
        or not cols
        or not all(isinstance(c, str) and c.lower() in search.SEARCHABLE_COLUMNS for c in cols)
    ):
        return "BAD_COLUMNS", None
    if "limit" in v:
        lim = v["limit"]
        if isinstance(lim, bool) or not isinstance(lim, int) or not 1 <= lim <= 1000:
            return "BAD_LIMIT", None
    else:
        lim = 10
    return None, (q, [c.lower() for c in cols], lim)


def test_request_audit_matches_python(spark):
    reqs = read_table(spark, SMALL, "search_requests")
    got = {r.request_id: (r.valid, r.problem, r.requests_seen) for r in search.request_audit(reqs).collect()}
    seen = Counter(r.request_id for r in reqs.collect())
    bodies = {r.request_id: r.body for r in reqs.collect()}
    want = {rid: (classify(b)[0] is None, classify(b)[0], seen[rid]) for rid, b in bodies.items()}
    assert got == want


def test_json_answers_match_brute_force(spark, small_index):
    tables, chunks = small_index
    reqs = read_table(spark, SMALL, "search_requests")
    got = {r.request_id: (r.response, r.error) for r in jobs.search_json(spark, tables.index, reqs).collect()}
    bodies = {r.request_id: r.body for r in reqs.collect()}
    assert set(got) == set(bodies)
    by_key = {(c.relative_path, c.chunk_index): c for c in chunks}
    cache = {}
    for rid, body in bodies.items():
        problem, parsed = classify(body)
        response, error = got[rid]
        if problem:
            assert response is None and error
            continue
        assert error is None
        q, cols, lim = parsed
        if q not in cache:
            cache[q] = brute_force(chunks, q, 1000)
        want = [{c: by_key[(p, i)][c] for c in cols} for _, p, i, _ in cache[q][:lim]]
        assert json.loads(response) == {"results": want}, rid


def test_notes_search_matches_brute_force(spark):
    svc = read_table(spark, SMALL, "service").select("service_id", "technician_notes").distinct().collect()
    docs = [r for r in svc if r.technician_notes is not None and _toks(r.technician_notes)]
    terms = set(_toks(search.NOTES_QUERY))
    n = len(docs)
    avgdl = sum(len(_toks(d.technician_notes)) for d in docs) / n
    tfs = [Counter(_toks(d.technician_notes)) for d in docs]
    dfs = {t: sum(1 for tf in tfs if t in tf) for t in terms}
    scored = []
    for d, tf in zip(docs, tfs):
        dl = sum(tf.values())
        parts = [
            _round9(math.log(1 + (n - dfs[t] + 0.5) / (dfs[t] + 0.5)) * tf[t] * 2.2
                    / (tf[t] + 1.2 * (0.25 + 0.75 * dl / avgdl)))
            for t in terms if tf[t]
        ]
        if parts:
            scored.append((-sum(parts), d.service_id, d.technician_notes))
    scored.sort()
    want = [(i + 1, s[1], -s[0], s[2]) for i, s in enumerate(scored[:10])]
    got = [tuple(r) for r in jobs.notes_search(spark, SMALL).collect()]
    assert got == want


def test_fault_code_guides_match_single_searches(spark, small_index):
    tables, chunks = small_index
    svc = read_table(spark, SMALL, "service")
    got = {}
    for r in jobs.fault_code_guides(spark, svc, tables.index).collect():
        got.setdefault(r.fault_code, []).append((r.rank, r.relative_path, r.chunk_index, r.score))
    assert got
    for code, hits in list(got.items())[:15]:
        assert sorted(hits) == brute_force(chunks, code, 3)


def test_blocks_of_any_size_rank_alike(spark):
    # Equal texts tie, "oil" stands in every chunk, and the last query matches nothing.
    texts = ["oil filter", "oil", "oil", "oil pump seal", "oil filter filter"] * 6
    rows = [(f"m{k % 7}.pdf", k, text) for k, text in enumerate(texts)]
    index = search.build_index(spark.createDataFrame(rows, "relative_path string, chunk_index int, chunk_text string"))
    asked = [("filter oil", 4), ("oil", 9), ("pump", 1000), ("brake", 3), ("", 5)]
    queries = spark.createDataFrame(asked, "terms string, k int")
    whole = {tuple(r) for r in search.batch_scores(queries, index).collect()}
    assert whole == {tuple(r) for r in search.batch_scores(queries, index, query_block=2, chunk_block=7).collect()}
    assert Counter(r[0] for r in whole) == {"filter oil": 4, "oil": 9, "pump": 6}
    for terms, k in asked[:2]:
        want = search.top_hits(index, terms.split(), k, ()).collect()
        assert {(terms, r.relative_path, r.chunk_index, r.score, r.rank) for r in want} == {r for r in whole if r[0] == terms}


def test_text_after_the_object_is_malformed(spark):
    ok = '{"query": "oil", "columns": ["chunk_text"]}'
    bodies = [ok, ok + " trailing", ok + "}", ok + ok, ok + "," + ok, ok + ',"end"', "[" + ok + "]", f"\n{ok}\n"]  # made up
    requests = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "request_id long, body string")
    got = {r.request_id: r.valid for r in search.request_audit(requests).collect()}
    assert got == {k: k in (0, 7) for k in range(len(bodies))}


def test_json_values_keep_line_separators(spark):
    text = "a b\u0085c\n"
    got = spark.createDataFrame([(text,)], "t string").select(search._json_value(F.col("t")).alias("j")).first().j
    assert json.loads(got) == text


def test_an_empty_index_has_no_hits(spark):
    chunks = spark.createDataFrame([], "relative_path string, chunk_index int, chunk_text string")
    index = search.build_index(chunks)
    assert search.scores(index.postings, index.stats, ["oil"]).collect() == []


def test_chunks_are_copied_for_few_blocks_of_queries(spark):
    """However many queries there are, chunks are copied only as often as it takes to keep all cores busy."""
    chunks = spark.range(70).selectExpr("cast(id as string) relative_path", "0 chunk_index", "'a word' chunk_text")
    index = search.build_index(chunks)
    cores = spark.sparkContext.defaultParallelism
    query_blocks, chunk_blocks = search.block_counts(spark.range(100_000), index, 1, 7)
    assert chunk_blocks == 11 and (query_blocks - 1) * chunk_blocks < 2 * cores
