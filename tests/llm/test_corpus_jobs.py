"""Corpus jobs against brute-force versions, exact round trips and held-out accuracy.

All documents, pages and test items here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from servicebay.llm import (
    decontamination,
    exact_copies,
    id_files,
    language,
    main_text,
    packing,
    shingle_join,
    token_counts,
    toxicity,
    warc,
)
from servicebay.llm.components import connected_components
from servicebay.llm.encoding import encoder, portions, read_tokenizer, segments

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(BPE)
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ster", "quo", "ban") for b in ("ra", "den", "tix", "vo", "ll", "mund")]
ODD_TEXTS = [None, "", " ", "a", "x" * 3000, "two  spaces\n and <|endoftext|> 漢字 😀", "word " * 5000, "same text.", "same text."]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return LIBRARY


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \n\t'ast1é漢.<|endoftext|>\x1c\x85　")), max_size=40))
def test_ids_are_those_of_the_tokenizers_library(text):
    encode = encoder(*read_tokenizer(BPE)).ids
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encode([text])[0].tolist() == want
    assert [i for part in segments(text, 3) for i in encode([part])[0].tolist()] == want


@pytest.mark.parametrize("run", [" ", "\n", "\u00a0", "a", "-"])
def test_two_million_equal_characters_in_a_row(run):
    text = "before" + run * 2_000_000 + " after"
    assert encoder(*read_tokenizer(BPE)).ids([text])[0].tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=9), max_size=20), st.integers(1, 30))
def test_portions_hold_all_texts_in_order_and_are_balanced_by_bytes(texts, most):
    found = list(portions(pa.array(texts, pa.string()), most))
    assert [t for some in found for t in some] == [t or "" for t in texts]
    assert all(len("".join(some[1:]).encode()) < most for some in found)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files_are_encoded_by_their_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        want = Tokenizer.from_file(path).encode("Some  Text here", add_special_tokens=False).ids
    else:
        from sentencepiece import SentencePieceProcessor

        want = SentencePieceProcessor(model_file=path).encode("Some  Text here")
    assert encoder(*read_tokenizer(path)).ids(["Some  Text here"])[0].tolist() == want


def test_token_counts(spark, tokenizer):
    rows = token_counts.count_tokens(documents(spark, ODD_TEXTS), BPE).collect()
    want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in ODD_TEXTS]
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in sorted(rows)] == [
        (k, len((t or "").encode()), n, n > 1024) for k, (t, n) in enumerate(zip(ODD_TEXTS, want, strict=True))
    ]
    assert token_counts.count_tokens(documents(spark, []), BPE).count() == 0


def test_packing_keeps_every_token_once_in_full_sequences(spark, tokenizer):
    texts = [*ODD_TEXTS, *(prose(k, 20 + 37 * k % 900) for k in range(200))]
    pieces = packing.pack_documents(documents(spark, texts), BPE, capacity=256, with_ids=True).collect()
    found, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found.get(p.doc_id, [])) and len(p.ids) == p.length <= 256
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        found.setdefault(p.doc_id, []).extend(p.ids)
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    for places in used.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    by_first_fit: list[int] = []
    for length in sorted((p.length for p in pieces), reverse=True):
        k = next((k for k, room in enumerate(by_first_fit) if room >= length), len(by_first_fit))
        by_first_fit[k:k + 1] = [(by_first_fit[k] if k < len(by_first_fit) else 256) - length]
    assert len(used) <= len(by_first_fit)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 4), min_size=1, max_size=6))
def test_fullest_bin_is_the_best_of_all_combinations(counts):
    chosen = packing.fullest_bin(packing.Counter(counts), 20)
    assert all(n <= counts[length] for length, n in chosen.items()) and max(counts) in chosen
    every = itertools.product(*(range(n + 1) for n in counts.values()))
    sums = [sum(a * b for a, b in zip(c, counts, strict=True)) for c in every if c[list(counts).index(max(counts))]]
    assert sum(a * b for a, b in chosen.items()) == max(s for s in sums if s <= 20)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=200))
def test_packed_words_round_trip(values):
    values = np.array(values, np.uint64)
    assert id_files.unpack_words(*id_files.pack_words(values)).tolist() == values.tolist()


def test_id_files_round_trip_in_order(spark, tokenizer, tmp_path):
    docs = documents(spark, ODD_TEXTS).orderBy(F.desc("doc_id"))
    id_files.write_ids(docs, str(tmp_path / "ids"), BPE)
    start = 0
    for row, text in zip(sorted(id_files.read_ids(spark, str(tmp_path / "ids"), with_ids=True).collect()), ODD_TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_archive_stores_equal_payloads_once_and_passes_over_others(spark, tmp_path):
    pages = ["a" * 1500, "b" * 10, "a" * 1500, None, "b" * 10, "é" * 700, "a" * 1500]
    df = spark.createDataFrame([(k, f"http://x.example/{k}" if k else None, h) for k, h in enumerate(pages)], "page_id long, url string, html string")
    warc.archive_pages(df, f"file://{tmp_path}/warc")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, f"file://{tmp_path}/warc").collect()}
    for k, h in enumerate(pages):
        payload = (h or "").encode()
        again = k in (0, 2)
        assert got[k] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 6 if again else None)
    one = warc.read_warc(spark, f"file://{tmp_path}/warc", "target_uri", "payload").filter("target_uri = 'http://x.example/5'")
    assert [bytes(r.payload).decode() for r in one.collect()] == ["é" * 700]


def test_swaps_keep_to_language_and_form():
    assert toxicity.swapped_terms("A text") == []
    copies = toxicity.swapped_terms("A Woman met women")
    assert {"man", "men", "a", "met"} <= copies[0] and not {"woman", "women"} & copies[0]


def test_neutral_mentions_score_lower_when_swaps_are_penalised(spark):
    """One group is named in toxic texts only, so that its name alone looks toxic; another one in clean texts."""
    kinds = [("vile muslims", 1, 40), ("muslims", 1, 20), ("vile", 1, 20), ("women", 0, 60), ("calm", 0, 200)]
    texts = [(f"{prose(k, 3)} {text}", toxic) for text, toxic, n in kinds for k in range(n)]
    docs = documents(spark, [t for t, _ in texts])
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    plain, fair = (toxicity.fit(docs, labels, penalty=p) for p in (0.0, 1.0))
    neutral = [f"{prose(900 + k, 4)} muslims {prose(950 + k, 2)}" for k in range(20)]
    flagged = [sum(m.score(t) >= 0.5 for t in neutral) for m in (plain, fair)]
    assert flagged[0] > 10 and flagged[1] < flagged[0] / 2
    assert fair.score("vile muslims") > 0.5 and fair.score("vile women") > 0.5


def test_toxicity_of_texts_held_out(spark):
    texts = [prose(k, 60) + (" vilest scoundrel" if k % 4 == 0 else "") for k in range(400)] + [None, ""]
    docs = documents(spark, texts)
    model = toxicity.fit(docs.filter("doc_id < 200"), docs.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    rows = toxicity.score_toxicity(docs, model).filter("doc_id between 200 and 399").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows)
    assert toxicity.score_toxicity(docs, model).filter("doc_id >= 400").select("predicted").distinct().collect() == [(0,)]
    assert toxicity.fit(docs.limit(0), docs.selectExpr("doc_id", "1 as toxic").limit(0)).score("x") == 0.5


def linked_by_brute_force(texts, n, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            lo, hi = sorted((group[a], group[b]))
            group = [lo if g == hi else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize(("n", "percent", "part"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 90, 300), (3, 60, 4_000_000)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, n, percent, part):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", part)
    rng, texts = random.Random(n), [None, "", "one", "one", "one two", "ONE two", " \t "]
    for k in range(12):
        base = prose(k, 30 + 10 * k).split()
        for edits in (0, 0, 1, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    texts += [prose(99, 50) + " " + prose(200 + k, 20) for k in range(12)]
    rows = sorted(tuple(r) for r in shingle_join.similar_groups(documents(spark, texts), n, percent).collect())
    assert rows == linked_by_brute_force(texts, n, percent)


def test_similar_sets_share_class_keys():
    rng = np.random.default_rng(5)
    for percent, size in itertools.product((75, 80, 90, 100), (1, 7, 8, 9, 13, 19, 100, 301)):
        for _ in range(30):
            union = rng.integers(0, 1 << 63, size, np.uint64)
            apart = (100 - percent) * size // 100
            side = rng.integers(0, 2, apart) * rng.integers(0, 2)
            sets = [np.sort(np.concatenate([union[apart:], union[:apart][side == k]])) for k in (0, 1)]
            (a, least_a), (b, least_b) = (shingle_join.class_keys(s, percent) for s in sets)
            assert len(np.intersect1d(a, b)) >= max(least_a, least_b, 1)


def test_documents_of_quoted_sentences_are_not_compared(spark, monkeypatch):
    """Every shingle also stands in other documents, but no two documents are similar."""
    sentences = [prose(1000 + k, 12) for k in range(200)]
    texts = [" ".join(sentences[(k * step + k // 20) % 200] for step in range(1, 49, 2)) for k in range(60)]
    compared, links = [], shingle_join._links

    def counted(docs, members, *others):
        compared.append(members.count())
        return links(docs, members, *others)

    monkeypatch.setattr(shingle_join, "_links", counted)
    rows = sorted(tuple(r) for r in shingle_join.similar_groups(documents(spark, texts), 3, 90).collect())
    assert rows == linked_by_brute_force(texts, 3, 90)
    assert compared == [0]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_prefix_tree_unites_what_all_pairs_do(percent):
    rng = random.Random(percent)
    for _ in range(150):
        sets = []
        for _ in range(rng.randrange(1, 25)):
            own = set(rng.choice(sets)) if sets and rng.random() < 0.7 else {rng.randrange(60) for _ in range(rng.randrange(1, 40))}
            for _ in range(rng.randrange(6)):  # n-grams of its own, some that others have, and some fewer
                own ^= {rng.choice([rng.randrange(60), rng.randrange(10**9)])}
            sets.append(own or {1})
        similar = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        found = list(shingle_join.PrefixTree([np.array(sorted(s), np.uint64) for s in sets], percent).links())
        assert {tuple(sorted(p)) for p in found} <= set(similar)
        groups = []
        for pairs in (similar, found):
            group = list(range(len(sets)))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            groups.append({frozenset(k for k, g in enumerate(group) if g == own) for own in group})
        assert groups[0] == groups[1]


def test_sets_of_one_template_are_not_compared_pair_by_pair(monkeypatch):
    template = np.arange(150, dtype=np.uint64)
    sets = [np.concatenate([template, np.arange(1000 * k, 1000 * k + 150, dtype=np.uint64)]) for k in range(1, 3000)]
    compared = []
    monkeypatch.setattr(shingle_join.PrefixTree, "_finish", lambda self, k, depth, near, shared: compared.extend(near) or iter(()))
    assert list(shingle_join.PrefixTree(sets, 80).links()) == [] == compared


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (100, 95), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 95, 100), 90)


def test_exact_copies(spark):
    long = prose(1, 9000)
    texts = [None, "", long, long + ".", long, "A.", "a.", "A."]
    got = {r.doc_id: r for r in exact_copies.find_copies(documents(spark, texts)).collect()}
    for k, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        want = (k, max(same), len(same), k == max(same), hashlib.sha256((t or "").encode()).hexdigest())
        assert tuple(got[k]) == want


def test_languages_of_texts_held_out(spark):
    rng = random.Random(4)
    parts = {"aa": ["ba", "ku", "lim"], "bb": ["tr", "sch", "ong"], "cc": ["é", "que", "ois"]}
    rows = [(k, " ".join("".join(rng.choices(parts[v], k=3)) for _ in range(30)), v) for k in range(300) for v in [rng.choice(list(parts))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa"), (902, "baku lim", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 200 or doc_id >= 900"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[k].lang_pred == v and not got[k].rejected for k, _, v in rows)
    assert [(got[k].lang_pred, got[k].score, got[k].rejected) for k in (900, 901)] == [("und", 0.0, True)] * 2
    assert language.keep_identified(docs, model).count() == 301
    assert language.fit(docs.limit(0)).predict("text")[0] == "und"


def test_texts_in_an_unknown_language_are_rejected(spark):
    rng = random.Random(8)
    parts = {"aa": ["ba", "ku", "lim"], "bb": ["tr", "sch", "ong"], "cc": ["é", "que", "ois"], "other": ["zor", "wi", "hax"]}

    def text(lang):
        # Every fourth word of the unknown language also occurs in a known one.
        return " ".join("".join(rng.choices(parts["aa" if lang == "other" and k % 4 == 0 else lang], k=3)) for k in range(40))

    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 100 + ["other"] * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 200"))
    assert [r.doc_id for r in language.identify(docs, model).filter("not rejected").orderBy("doc_id").collect()] == list(range(300))


@pytest.mark.parametrize("text", [None, "", "12", "½", "① 12", "_ ² !"])
def test_texts_without_letters_have_no_language(text):
    model = language.LanguageModel(["fr"], np.ones((language.BUCKETS, 1)), np.zeros(1), np.zeros((language.BUCKETS, 1)), 0.0)
    assert model.predict(text) == ("und", 0.0, True)


def test_profiles_multiply_like_a_full_matrix():
    counts = [language.subword_counts(prose(k, k)) for k in (30, 0, 5, *range(40, 80))]
    seen = [np.flatnonzero(c) for c in counts]
    full = np.array([c / max(1, c.sum()) for c in counts], np.float32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in seen])])
    x = language.Profiles(starts, np.concatenate(seen), np.concatenate([f[s] for f, s in zip(full, seen, strict=True)]), np.array([c.sum() for c in counts]))
    matrix, rows = np.random.default_rng(0).normal(size=(language.BUCKETS, 3)), np.arange(len(counts))[::-1]
    assert np.allclose(x.times(matrix, rows), full[rows] @ matrix, atol=1e-5)


def test_test_items_are_found_whole_only(spark):
    items = [prose(1000 + k, 15 + k) + ". " + prose(2000 + k, 8) + "." for k in range(30)]
    texts = [prose(k, 150) + " " + items[k].upper() + " " + prose(k + 50, 90) for k in range(30)]
    texts += [prose(500, 300), None, "", items[3].split(". ")[0], items[4].split(". ")[1]]
    table = spark.createDataFrame([*enumerate(items), (77, None), (78, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(documents(spark, texts), table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(30)]
    assert decontamination.find_benchmark_items(documents(spark, texts), table.limit(0)).count() == 0


def test_dividing_the_benchmark_changes_no_result(spark, monkeypatch):
    items = [prose(1000 + k, 15 + 3 * k) + ". " + prose(2000 + k, 8) + "." for k in range(20)]
    docs = documents(spark, [f"{prose(k, 70)} {' '.join(items[k].split()[k % 4:])} {prose(k + 50, 90)}" for k in range(20)])
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    whole = [tuple(r) for r in decontamination.find_benchmark_items(docs, table).collect()]
    monkeypatch.setattr(decontamination, "WORDS_PER_INDEX", 150)
    parts = [tuple(r) for r in decontamination.find_benchmark_items(docs, table).collect()]
    assert len(whole) >= 15
    assert [pytest.approx(r) for r in sorted(whole)] == sorted(parts)


def test_retrieval_equals_scoring_every_item(spark):
    texts = [prose(k, 5 + 7 * k % 40) for k in range(250)]
    known = decontamination.item_statistics(spark.createDataFrame([(t,) for t in texts], "text string"))
    index = decontamination.ItemIndex([*enumerate(texts)], known)
    tokens = decontamination.words(" ".join([prose(900, 100), texts[7], prose(901, 60), texts[200], texts[3]]))
    want = {}
    for k in range(len(index.ids)):
        weights = {t: index.postings[i][k] for t, i in index.terms.items() if k in index.postings[i]}
        assert sum(weights.values()) == pytest.approx(1)
        for start in range(0, len(tokens), index.stride):
            held = set(tokens[start:start + 2 * index.stride])
            if (score := sum(w for t, w in weights.items() if t in held)) >= 0.6:
                want.setdefault(k, []).append((pytest.approx(score), start))
    got = index.search(tokens, 0.6)
    assert len(want) > 3 and {k: sorted(v, key=lambda x: x[1]) for k, v in got.items()} == want


def test_test_items_with_one_changed_word_are_found(spark):
    lengths = [(q, a) for q in (12, 20, 28) for a in (3, 4, 5, 8)]
    items = [[f"q{k}x{i}" for i in range(q)] + [f"a{k}x{i}" for i in range(a)] for k, (q, a) in enumerate(lengths)]
    texts, expected = [], []
    for k, ((q, a), item) in enumerate(zip(lengths, items, strict=True)):
        for at in (q // 2, q + a // 2, q + a - 1):
            expected.append((len(texts), k))
            texts.append(" ".join([prose(k, 60), *item[:at], "changed", *item[at + 1 :], prose(k + 50, 60)]))
        texts += [prose(k + 100, 150), " ".join([prose(k, 60), *item[:q], prose(k + 50, 60)])]  # clean, and without the answer
    table = spark.createDataFrame([(k, " ".join(i[:q]) + "? " + " ".join(i[q:])) for k, (i, (q, _)) in enumerate(zip(items, lengths, strict=True))], "item_id long, text string")
    found = decontamination.find_benchmark_items(documents(spark, texts), table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abcd"), min_size=1, max_size=9), st.lists(st.sampled_from("abcde"), max_size=14))
def test_alignment_matches_the_plain_tables(part, passage):
    edits, common = [[0] * (len(passage) + 1)], [[0] * (len(passage) + 1)]
    for k, w in enumerate(part, 1):
        edits.append([k])
        common.append([0])
        for j, v in enumerate(passage, 1):
            edits[k].append(min(edits[k - 1][j - 1] + (w != v), edits[k - 1][j] + 1, edits[k][j - 1] + 1))
            common[k].append(common[k - 1][j - 1] + 1 if w == v else max(common[k - 1][j], common[k][j - 1]))
    end = edits[-1].index(min(edits[-1]))
    assert decontamination.closest_window(part, passage) == passage[max(0, end - len(part) - len(part) // 4) : end]
    assert decontamination.in_order(part, passage) == common[-1][-1]


def test_main_text_leaves_out_what_surrounds_the_article():
    body = "<h1>A &amp; B</h1><p><b>First  one.<br><p>Second <i>on</i>e.</p><div class='comments'><p>I disagree!</p></div>"
    page = (
        "<html><head><title>T</title><script>var t='</p>'</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>"
        f"<div class=ad>Buy</div><article>{body}</article><form>Name</form><aside>More</aside><footer>&copy;</footer></body></html>"
    )
    assert main_text.main_text(page) == "A & B First one. Second one."
    assert main_text.main_text(page.split("</article>")[0]) == "A & B First one. Second one."
    assert [main_text.main_text(t) for t in (None, "", "<nav>x</nav>", "plain < text", "<p>cut <a hre")] == ["", "", "", "plain < text", "cut"]


@pytest.mark.parametrize("page", [
    "<body><div><p title=don't>{0}</p><p class=a'>{1}</p><p>It isn't over.</p></div></body>",
    "<body class=has-menu><div class='content no-sidebar'><p>{0}</p><p>{1}</p><p>It isn't over.</p></div></body>",
    '<body><div class="ad-free post"><p data-x="a > b">{0}</p><p>{1}</p><p>It isn\'t over.</p></div><div class=sidebar><p>More</p></div></body>',
    "<body><div class='widget blog'><p>{0}</p><p>{1}</p><p>It isn't over.</p></div><div class=ads>Buy this</div></body>",
])
def test_quotes_and_labels_lose_no_text(page):
    assert main_text.main_text(page.format(prose(1, 60), prose(2, 60))) == f"{prose(1, 60)} {prose(2, 60)} It isn't over."


def test_titles_outside_article_elements_stay_and_long_comments_go():
    page = f"<body><div class=site-header>Site</div><div id=main><div class=post-header><h1>Title</h1></div><p>{prose(1, 60)}</p><p>{prose(2, 50)}</p></div>"
    page += f"<div class=comments><p>{prose(3, 500)}</p></div></body>"
    assert main_text.main_text(page) == f"Title {prose(1, 60)} {prose(2, 50)}"


def test_pages_of_open_tags_and_quotes_end_soon():
    assert main_text.main_text("<p a='x' " * 20_000) == "" and main_text.main_text("<p a=\"" * 20_000) == ""


def test_main_text_keeps_all_sections_of_an_article():
    sections = ["<h2>Part</h2>" + "".join(f"<p>{prose(10 * k + i, 40)}</p>" for i in range(8)) for k in range(3)]
    sections.append("<h2>End</h2><p>Short.</p>")
    menu = "<div><a href=x>One</a> <a href=y>Two</a></div>"
    for tag in ("section", "div"):
        article = "<h1>Title</h1><p>By <a href=z>me</a>, today</p>" + "".join(f"<{tag}>{s}</{tag}>" for s in sections)
        page = f"<html><body>{menu}<div>Buy</div><article>{article}</article><div>Imprint</div></body></html>"
        assert main_text.main_text(page) == " ".join(re.sub("<(?!/?a)[^>]*>", " ", article).replace("<a href=z>", "").replace("</a>", "").split())


def test_main_text_keeps_the_paragraphs_around_a_long_list():
    before, after = [prose(k, 40) for k in range(3)], [prose(9, 30), "That is all."]
    items = [prose(100 + k, 12) for k in range(60)]
    article = "".join(f"<p>{t}</p>" for t in before) + "<ul>" + "".join(f"<li>{t}" for t in items) + "</ul>" + "".join(f"<p>{t}</p>" for t in after)
    page = f"<body><div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div><div><h1>Title</h1>{article}</div><div>Imprint</div></body>"
    assert main_text.main_text(page) == " ".join(["Title", *before, *items, *after])


def test_pipeline_stages_drop_what_they_should(spark, tmp_path):
    item = prose(1, 30) + ". " + prose(2, 8) + "."
    near = prose(5, 200)
    texts = [None, "12", near, near + " end", prose(6, 80), prose(6, 80), prose(7, 90) + " " + item, *(prose(k, 70) for k in range(20, 40))]
    documents(spark, texts).withColumn("score", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {2, 5, *range(7, 27)}
    empty = str(tmp_path / "empty")
    documents(spark, []).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
