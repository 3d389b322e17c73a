"""Keyword search over chunks: index build, BM25 ranking, filtered and batch search.

Index layout (three tables):

* ``chunks``: key ``(relative_path, chunk_index)``, text, attributes, token
  count and a row hash (used by incremental refresh);
* ``postings``: ``term, relative_path, chunk_index, tf, chunk_tokens``,
  range-partitioned and sorted by term, so a query's term filter skips
  row groups through Parquet statistics;
* ``stats``: one row, chunk count and total tokens.

Tokens are maximal runs of Unicode letters and digits in the lower-cased
text. Term frequencies are counted inside each chunk row (no shuffle); the
only shuffle of the build is the range partitioning that sorts postings.

Ranking is BM25 (k1 = 1.2, b = 0.75) with
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Each term's part is rounded to
a ``decimal(18,9)`` before summing, so scores do not depend on partitioning,
and ties break by key. Document frequencies are counted at query time over
the matching postings; statistics always come from the whole index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.functions.text import tokens
from servicebay.session import materialize
from servicebay.sources import versioned

SCORE = DecimalType(18, 9)
K1 = 1.2
B = 0.75
DEFAULT_QUERY = "P0420 diagnostic procedure oxygen sensor test"
DEFAULT_LIMIT = 3
DEFAULT_COLUMNS = ("chunk_text", "document_title", "model_number")
# Columns a search request may ask for.
SEARCHABLE_COLUMNS = (
    "chunk_text",
    "relative_path",
    "document_type",
    "document_title",
    "chunk_index",
    "model_number",
)
ATTRIBUTES = ("relative_path", "document_type", "document_title", "model_number", "chunk_index")
KEY = ("relative_path", "chunk_index")
# Limit of a request that gives none, and the largest limit accepted.
REQUEST_DEFAULT_LIMIT = 10
REQUEST_MAX_LIMIT = 1000


@dataclass
class Index:
    """The three tables of a keyword index."""

    chunks: DataFrame
    postings: DataFrame
    stats: DataFrame


def build_index(chunks: DataFrame, key: tuple[str, ...] = KEY, text: str = "chunk_text") -> Index:
    """Index tables for chunk rows holding ``key`` columns, ``text`` and attributes."""
    tokenized = chunks.withColumn("_toks", tokens(F.col(text)))
    attrs = [c for c in chunks.columns if c not in key and c != text]
    row_hash = F.xxhash64(*[F.col(c) for c in (*key, text, *attrs)])
    chunk_table = tokenized.select(
        *key, text, *attrs, F.size("_toks").alias("chunk_tokens"), row_hash.alias("row_hash")
    )
    # A chunk's tokens stand in one partition, so they are counted before the shuffle.
    occurrences = tokenized.select(*key, F.size("_toks").alias("chunk_tokens"), F.explode("_toks").alias("term"))
    postings = occurrences.groupBy("term", *key, "chunk_tokens").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    postings = postings.select("term", *key, "tf", "chunk_tokens")
    return Index(chunk_table, postings, index_stats(chunk_table))


def index_stats(chunks: DataFrame) -> DataFrame:
    """The statistics row of an index: its number of chunks and their tokens."""
    return chunks.agg(F.count(F.lit(1)).alias("chunks"), F.coalesce(F.sum("chunk_tokens"), F.lit(0)).alias("total_tokens"))


INDEX_TABLES = ("index_chunks", "postings", "stats")
POSITIONS = "positions"


def term_positions(chunks: DataFrame, key: tuple[str, ...] = KEY, text: str = "chunk_text") -> DataFrame:
    """``term, relative_path, chunk_index, positions``: where each token stands in each chunk, from 0."""
    placed = chunks.select(*key, F.posexplode(tokens(F.col(text))).alias("position", "term"))
    return placed.groupBy("term", *key).agg(F.array_sort(F.collect_list("position")).alias("positions"))


def write_index(spark: SparkSession, index: Index, base: str, postings_partitions: int | None = None) -> None:
    """Publish the three index tables and the positions of their terms as one new version of the table set at ``base``.

    Postings are range-partitioned and sorted by term, chunks by key, so
    term lookups and key lookups both skip row groups by their statistics.
    Readers see the previous index until the new one is published whole.
    """
    chunks = index.chunks.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    postings = index.postings
    postings = (
        postings.repartitionByRange(postings_partitions, "term")
        if postings_partitions
        else postings.repartitionByRange("term")
    )
    frames = {
        "index_chunks": chunks,
        "postings": postings.sortWithinPartitions("term", *KEY),
        "stats": index.stats,
        POSITIONS: term_positions(index.chunks).repartitionByRange("term").sortWithinPartitions("term", *KEY),
    }
    versioned.publish(spark, base, frames)


def read_index(spark: SparkSession, base: str) -> Index:
    """The published index of the table set at ``base``."""
    return Index(*[versioned.read_current(spark, base, name) for name in INDEX_TABLES])


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """Distinct tokens of a query string, tokenised exactly like the chunks."""
    row = spark.createDataFrame([(query,)], "q string").select(F.array_distinct(tokens(F.col("q"))).alias("t")).first()
    return list(row.t or [])


def _part(tf: Column, dl: Column, df: Column, n: Column, avgdl: Column) -> Column:
    idf = F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))
    weight = idf * tf * F.lit(K1 + 1.0) / (tf + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / avgdl))
    return F.round(weight, 9).cast(SCORE)


def _stats_columns(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("chunks").cast("double").alias("_n"),
        F.try_divide("total_tokens", "chunks").cast("double").alias("_avgdl"),
    )


def scores(postings: DataFrame, stats: DataFrame, terms: list[str], key: tuple[str, ...] = KEY) -> DataFrame:
    """BM25 score of every chunk holding at least one of ``terms``: ``key..., score``.

    The term list is a literal IN filter, pushed into the postings scan.
    Document frequencies are one row per query term, and the statistics one
    row, so both joins broadcast tables of proven size.
    """
    hits = postings.filter(F.col("term").isin(*terms)) if terms else postings.limit(0)
    df = hits.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("_df"))
    parts = hits.join(F.broadcast(df), "term").crossJoin(F.broadcast(_stats_columns(stats)))
    scored = parts.select(
        *key,
        _part(F.col("tf").cast("double"), F.col("chunk_tokens").cast("double"), F.col("_df"), F.col("_n"), F.col("_avgdl")).alias("_part"),
    )
    return scored.groupBy(*key).agg(F.sum("_part").cast(SCORE).alias("score"))


def top_hits(
    index: Index,
    terms: list[str],
    limit: int,
    columns: tuple[str, ...] = DEFAULT_COLUMNS,
    where: Column | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Best ``limit`` chunks for ``terms``: ``rank, relative_path, chunk_index, score, columns...``.

    A ``where`` condition on chunk attributes and the chunk keys ``among`` which
    to search are applied before the limit; statistics still come from the whole index.
    """
    ranked = scores(index.postings, index.stats, terms)
    if among is not None:
        ranked = ranked.join(among, list(KEY), "left_semi")
    if where is not None:
        allowed = index.chunks.filter(where).select(*KEY)
        ranked = ranked.join(allowed, list(KEY), "left_semi")
    order = [F.col("score").desc(), F.col("relative_path").asc(), F.col("chunk_index").asc()]
    # The winners: at most `limit` rows, fetched so the chunk lookup can be
    # pushed into the scan as a path filter.
    winners = ranked.orderBy(*order).limit(limit).collect()
    spark = index.chunks.sparkSession
    top = spark.createDataFrame(winners, ranked.schema)
    extra = [c for c in columns if c not in KEY]
    paths = sorted({w.relative_path for w in winners})
    wanted = index.chunks.filter(F.col("relative_path").isin(*paths)) if paths else index.chunks.limit(0)
    with_cols = F.broadcast(top).join(wanted.select(*KEY, *extra), list(KEY))
    out = with_cols.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return out.select("rank", *KEY, "score", *extra)


def search(
    spark: SparkSession,
    index: Index,
    query: str = DEFAULT_QUERY,
    limit: int = DEFAULT_LIMIT,
    columns: tuple[str, ...] = DEFAULT_COLUMNS,
    where: Column | None = None,
) -> DataFrame:
    """Answer one free-text query against ``index``."""
    return top_hits(index, query_terms(spark, query), limit, columns, where)


def query_phrases(spark: SparkSession, query: str) -> list[list[str]]:
    """The tokens of each text between two double quotes of ``query``; a last quote without partner opens none."""
    pieces = query.split('"')
    quoted = pieces[1:len(pieces) - 1:2]
    rows = spark.createDataFrame([(q,) for q in quoted], "q string").select(tokens(F.col("q")).alias("t")).collect() if quoted else []
    return [list(r.t) for r in rows if r.t]


def chunks_with_phrase(positions: DataFrame, phrase: list[str]) -> DataFrame:
    """Keys of the chunks in which the tokens of ``phrase`` follow each other directly.

    The phrase starts where the positions of all its tokens, each less its place in the phrase, meet. Only the
    positions of these tokens are read.
    """
    places = [F.max(F.when(F.col("term") == term, F.col("positions"))).alias(f"_{k}") for k, term in enumerate(phrase)]
    held = positions.filter(F.col("term").isin(*phrase)).groupBy(*KEY).agg(*places)

    def starts(k: int) -> Column:
        return F.transform(F.col(f"_{k}"), lambda position: position - k)

    meeting = reduce(F.array_intersect, [starts(k) for k in range(len(phrase))])
    return held.filter(F.size(meeting) > 0).select(*KEY)


def search_phrases(
    spark: SparkSession,
    index: Index,
    positions: DataFrame,
    query: str,
    limit: int = DEFAULT_LIMIT,
    columns: tuple[str, ...] = DEFAULT_COLUMNS,
) -> DataFrame:
    """Answer a query whose quoted phrases every result must hold word by word."""
    among = None
    for phrase in query_phrases(spark, query):
        found = chunks_with_phrase(positions, phrase)
        among = found if among is None else among.join(found, list(KEY), "left_semi")
    return top_hits(index, query_terms(spark, query), limit, columns, among=among)


# ---------------------------------------------------------------------------
# Batch search over JSON requests.


def _is_blank(c: Column) -> Column:
    return c.rlike(r"(?U)^\s*$")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate request bodies: ``request_id, requests_seen, problem, query, columns, limit``.

    ``problem`` is the first failing test (MALFORMED, BAD_QUERY,
    BAD_COLUMNS, BAD_LIMIT) or NULL for an answerable request. Requests
    sharing an id are copies; one row per id remains.
    """
    per_id = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("requests_seen"), F.min("body").alias("body")
    )
    # The parser ignores text after a value. Inside an array, anything after the object shows.
    closed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')))
    alone = (F.try_variant_get(closed, "$[1]", "string") == "end") & F.try_variant_get(closed, "$[2]", "variant").isNull()
    v = F.when(alone, F.try_variant_get(closed, "$[0]", "variant"))
    kind = F.schema_of_variant(v)
    q_kind = F.schema_of_variant(F.try_variant_get(v, "$.query", "variant"))
    c_kind = F.schema_of_variant(F.try_variant_get(v, "$.columns", "variant"))
    l_kind = F.schema_of_variant(F.try_variant_get(v, "$.limit", "variant"))
    query = F.try_variant_get(v, "$.query", "string")
    cols = F.transform(F.try_variant_get(v, "$.columns", "array<string>"), lambda x: F.lower(x))
    limit = F.try_variant_get(v, "$.limit", "bigint")
    allowed = F.array(*[F.lit(c) for c in SEARCHABLE_COLUMNS])
    cols_ok = (
        (c_kind == "ARRAY<STRING>")
        & (F.size(cols) > 0)
        & F.forall(cols, lambda x: x.isNotNull() & F.array_contains(allowed, x))
    )
    limit_ok = l_kind.isNull() | ((l_kind == "BIGINT") & limit.between(1, REQUEST_MAX_LIMIT))
    problem = (
        F.when(kind.isNull() | ~kind.startswith("OBJECT"), F.lit("MALFORMED"))
        .when(q_kind.isNull() | (q_kind != "STRING") | _is_blank(query), F.lit("BAD_QUERY"))
        .when(~F.coalesce(cols_ok, F.lit(False)), F.lit("BAD_COLUMNS"))
        .when(~F.coalesce(limit_ok, F.lit(False)), F.lit("BAD_LIMIT"))
    )
    return per_id.select(
        "request_id",
        "requests_seen",
        problem.alias("problem"),
        query.alias("query"),
        F.array_distinct(cols).alias("columns"),
        F.coalesce(limit, F.lit(REQUEST_DEFAULT_LIMIT)).cast("int").alias("limit"),
    )


def request_audit(requests: DataFrame) -> DataFrame:
    """Validity and first problem of every request id."""
    parsed = parse_requests(requests)
    return parsed.select(
        "request_id", F.col("problem").isNull().alias("valid"), "problem", "requests_seen"
    )


_ERRORS = {
    "MALFORMED": "request body is not a JSON object",
    "BAD_QUERY": "query must be a non-blank string",
    "BAD_COLUMNS": "columns must be a non-empty array naming " + ", ".join(SEARCHABLE_COLUMNS),
    "BAD_LIMIT": f"limit must be an integer from 1 to {REQUEST_MAX_LIMIT}",
}


def _json_value(c: Column) -> Column:
    """JSON text of a scalar column (a string is quoted and escaped; NULL is null)."""
    text = F.to_json(F.array(c))
    return F.substring(text, F.lit(2), F.length(text) - 2)


# Distinct term sets that are worth a task of their own, and most chunks that one scoring task holds.
QUERY_BLOCK = 5_000
CHUNK_BLOCK = 20_000
# Queries whose hits a scoring task holds at a time.
QUERIES_AT_ONCE = 500
# Scores are summed as whole billionths, so that they do not depend on the order of summing.
BILLION = 1_000_000_000
HIT_SCHEMA = "terms string, relative_path string, chunk_index int, billionths bigint"


def query_key(query: Column) -> Column:
    """The distinct tokens of a query in order, joined by blanks: equal for queries that rank alike."""
    return F.array_join(F.array_sort(F.array_distinct(tokens(query))), " ")


def block_postings(chunks: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Rows of a block of chunks that hold each term, and the term's score there."""
    held = chunks["held"].combine_chunks()
    encoded = pc.list_flatten(held).dictionary_encode()
    codes = encoded.indices.to_numpy()
    by_term = np.argsort(codes, kind="stable")
    lengths = pc.fill_null(pc.list_value_length(held), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(held)), lengths)[by_term]
    parts = pc.list_flatten(chunks["parts"].combine_chunks()).to_numpy()[by_term]
    ends = np.searchsorted(codes[by_term], np.arange(len(encoded.dictionary) + 1))
    return {t: (rows[a:b], parts[a:b]) for t, a, b in zip(encoded.dictionary.to_pylist(), ends, ends[1:])}


def keyword_totals(postings: dict[str, tuple[np.ndarray, np.ndarray]], terms: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block of ``n`` chunks that hold one of the blank-separated ``terms``, and the scores of all rows."""
    total, found = np.zeros(n, np.int64), np.zeros(n, bool)
    for rows, parts in [postings[t] for t in terms.split(" ") if t in postings]:
        total[rows] += parts
        found[rows] = True
    return np.flatnonzero(found), total


def best_rows(hits: np.ndarray, total: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the rows ``hits`` with the largest ``total``, ties by row."""
    if len(hits) <= k:
        return hits
    last = np.partition(total[hits], -k)[-k]
    above = hits[total[hits] > last]
    return np.concatenate([above, hits[total[hits] == last][: k - len(above)]])


def _best_hits(chunks: pa.Table) -> Callable[[pa.Table], pa.Table]:
    """The best ``k`` chunks of a block for each query, ties by chunk key."""
    chunks = chunks.sort_by([(c, "ascending") for c in KEY])
    postings = block_postings(chunks)

    def answer(queries: pa.Table) -> pa.Table:
        best, best_scores = [], []
        for terms, k in zip(queries["terms"].to_pylist(), queries["k"].to_pylist()):
            hits, total = keyword_totals(postings, terms, len(chunks))
            best.append(best_rows(hits, total, k))
            best_scores.append(total[best[-1]])
        query_rows = np.repeat(np.arange(len(best)), [len(h) for h in best])
        keys = chunks.select(KEY).take(pa.array(np.concatenate([*best, np.zeros(0, np.int64)]), pa.int64()))
        return pa.table(
            [queries["terms"].take(pa.array(query_rows, pa.int64())), *keys.columns, np.concatenate([*best_scores, np.zeros(0, np.int64)])],
            names=["terms", *KEY, "billionths"],
        )

    return answer


def ask_blocks(
    queries: DataFrame, chunks: DataFrame, blocks: tuple[int, int], by: str, prepare: Callable[[pa.Table], Callable[[pa.Table], pa.Table]], schema: str
) -> DataFrame:
    """Answers of every block of ``chunks`` to every row of ``queries``, which has the key ``by``.

    ``prepare`` gets a block's chunks and returns what answers some queries. ``blocks`` are the numbers of query and
    chunk blocks. In a task the chunks come first. The queries follow and are answered a few at a time, so a task
    holds one block of chunks, however many queries there are.
    """
    query_blocks, chunk_blocks = blocks
    pair = ["query_block", "chunk_block"]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    chunk, query = F.struct(*chunks.columns), F.struct(*queries.columns)
    chunk_type, query_type = (df.select(c.alias("s")).schema["s"].dataType for df, c in ((chunks, chunk), (queries, query)))
    held = chunks.select(
        every(query_blocks).alias("query_block"),
        F.pmod(F.xxhash64(*KEY), F.lit(chunk_blocks)).cast("int").alias("chunk_block"),
        F.lit(False).alias("asks"), chunk.alias("chunk"), F.lit(None).cast(query_type).alias("query"),
    )
    asked = queries.select(
        F.pmod(F.xxhash64(by), F.lit(query_blocks)).cast("int").alias("query_block"),
        every(chunk_blocks).alias("chunk_block"),
        F.lit(True).alias("asks"), F.lit(None).cast(chunk_type).alias("chunk"), query.alias("query"),
    )

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, answer = None, [], None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (*pair, "asks")], axis=1)
            turns = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *turns], [*turns, len(batch)], strict=True):
                if a == b:
                    continue
                *block, asks = places[a].tolist()
                if block != current:
                    current, own, answer = block, [], None
                if not asks:
                    own.append(batch.column("chunk").slice(a, b - a))
                elif own or answer:
                    if answer is None:
                        answer, own = prepare(pa.Table.from_struct_array(pa.chunked_array(own))), []
                    for first in range(a, b, QUERIES_AT_ONCE):
                        some = batch.column("query").slice(first, min(QUERIES_AT_ONCE, b - first))
                        yield from answer(pa.Table.from_struct_array(some)).combine_chunks().to_batches()

    rows = held.union(asked).repartition(3 * query_blocks * chunk_blocks, *pair).sortWithinPartitions(*pair, "asks")
    return rows.mapInArrow(answers, schema)


def block_counts(queries: DataFrame, index: Index, query_block: int, chunk_block: int) -> tuple[int, int]:
    """Into how many blocks queries and chunks are cut.

    Chunks are copied for each block of queries, so there are only as many of these as keep all cores busy.
    """
    chunk_blocks = index.stats.first().chunks // chunk_block + 1
    busy = -(-2 * queries.sparkSession.sparkContext.defaultParallelism // chunk_blocks)
    return min(queries.count() // query_block + 1, busy), chunk_blocks


def weighted_chunks(index: Index, queries: DataFrame) -> DataFrame:
    """``relative_path, chunk_index, held, parts``: the terms of ``queries`` in each chunk, with their scores in billionths."""
    wanted = queries.filter(F.col("terms") != "").select(F.explode(F.split("terms", " ")).alias("term")).distinct()
    df = index.postings.join(wanted, "term").groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("_df"))
    part = _part(F.col("tf").cast("double"), F.col("chunk_tokens").cast("double"), F.col("_df"), F.col("_n"), F.col("_avgdl"))
    weighted = index.postings.join(df, "term").crossJoin(F.broadcast(_stats_columns(index.stats))).select(
        *KEY, F.struct("term", (part * BILLION).cast("long").alias("part")).alias("_p")
    )
    held = weighted.groupBy(*KEY).agg(F.collect_list("_p").alias("_p"))
    return held.select(*KEY, F.col("_p.term").alias("held"), F.col("_p.part").alias("parts"))


def batch_scores(queries: DataFrame, index: Index, query_block: int = QUERY_BLOCK, chunk_block: int = CHUNK_BLOCK) -> DataFrame:
    """Top-k BM25 hits of many queries: ``terms, relative_path, chunk_index, score, rank``.

    ``queries`` holds distinct ``terms`` (see :func:`query_key`) and their ``k``.
    Chunks are cut into blocks of bounded size, and each block is scored by a
    task for many queries, which returns only the best ``k`` chunks of its
    block for each query. No row stands for a query and a chunk that does
    not rank, and a term that most chunks hold does not gather in one task.
    """
    queries = materialize(queries.filter(F.col("terms") != ""))
    blocks = block_counts(queries, index, query_block, chunk_block)
    hits = ask_blocks(queries, weighted_chunks(index, queries), blocks, "terms", _best_hits, HIT_SCHEMA)
    order = Window.partitionBy("terms").orderBy(F.col("billionths").desc(), *[F.col(k).asc() for k in KEY])
    ranked = hits.withColumn("rank", F.row_number().over(order)).join(queries, "terms").filter(F.col("rank") <= F.col("k"))
    score = (F.col("billionths").cast("decimal(20,0)") / F.lit(BILLION)).cast(SCORE)
    return ranked.select("terms", *KEY, score.alias("score"), "rank")


def answer_requests(requests: DataFrame, index: Index) -> DataFrame:
    """``request_id, response, error`` for a table of JSON search requests.

    Requests with the same terms are ranked once by :func:`batch_scores`, and
    those that also ask for the same columns and number of hits share one
    response text. Only the final hits meet the chunk table.
    """
    parsed = materialize(parse_requests(requests).withColumn("terms", query_key(F.col("query"))))
    valid = parsed.filter(F.col("problem").isNull())
    ranked = batch_scores(valid.groupBy("terms").agg(F.max("limit").alias("k")), index)
    return responses(parsed, ranked, "terms", index)


def responses(parsed: DataFrame, ranked: DataFrame, by: str, index: Index) -> DataFrame:
    """``request_id, response, error`` of parsed requests, from the hits ranked for each value of their column ``by``."""
    attrs = index.chunks.select(*KEY, *[c for c in SEARCHABLE_COLUMNS if c not in KEY])
    valid = parsed.filter(F.col("problem").isNull())
    question = [by, "columns", "limit"]
    hits = valid.select(*question).distinct().join(ranked.join(attrs, list(KEY)), by).filter(
        F.col("rank") <= F.col("limit")
    )
    fields = [
        F.when(F.array_contains(F.col("columns"), name), F.concat(F.lit(f'"{name}":'), _json_value(F.col(name))))
        for name in SEARCHABLE_COLUMNS
    ]
    obj = F.concat(F.lit("{"), F.array_join(F.filter(F.array(*fields), lambda x: x.isNotNull()), ","), F.lit("}"))
    results = hits.groupBy(*question).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", obj.alias("o")))), lambda s: s["o"]), ","
        ).alias("_results")
    )
    answered = parsed.join(results, question, "left")
    response = F.concat(F.lit('{"results":['), F.coalesce(F.col("_results"), F.lit("")), F.lit("]}"))
    error = F.create_map(*[x for k, m in _ERRORS.items() for x in (F.lit(k), F.lit(m))])[F.col("problem")]
    return answered.select(
        "request_id",
        F.when(F.col("problem").isNull(), response).alias("response"),
        F.when(F.col("problem").isNotNull(), error).alias("error"),
    )


# ---------------------------------------------------------------------------
# Ranked search over other texts and batches of single-term queries.

NOTES_QUERY = "regen not completing P2463"
NOTES_LIMIT = 10


def notes_search(spark: SparkSession, service: DataFrame, query: str = NOTES_QUERY, limit: int = NOTES_LIMIT) -> DataFrame:
    """BM25 search over distinct (service_id, technician_notes) pairs holding a token.

    Only the query's terms are counted, inside each note, so no index is built.
    """
    terms = query_terms(spark, query)
    words = tokens(F.col("technician_notes"))

    def times(term: str) -> Column:
        return F.size(F.filter("_words", lambda word: word == term))

    counts = [times(term).alias(f"_tf{i}") for i, term in enumerate(terms)]
    # Read by the statistics and by the ranking: deduplicated and counted once.
    notes = materialize(
        service.select("service_id", "technician_notes")
        .distinct()
        .withColumn("_words", words)
        .filter(F.size("_words") > 0)
        .select("service_id", "technician_notes", F.size("_words").alias("_tokens"), *counts)
    )
    stats = notes.agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.avg("_tokens").alias("_avgdl"),
        *[F.count_if(F.col(f"_tf{i}") > 0).cast("double").alias(f"_df{i}") for i in range(len(terms))],
    )
    score = F.lit(0).cast(SCORE)
    for i in range(len(terms)):
        tf = F.col(f"_tf{i}")
        part = _part(tf.cast("double"), F.col("_tokens").cast("double"), F.col(f"_df{i}"), F.col("_n"), F.col("_avgdl"))
        score = score + F.when(tf > 0, part).otherwise(0)
    found = F.greatest(F.lit(0), F.lit(0), *[F.col(f"_tf{i}") for i in range(len(terms))]) > 0
    order = [F.col("score").desc(), F.col("service_id").asc(), F.col("technician_notes").asc()]
    hits = notes.filter(found).crossJoin(F.broadcast(stats)).withColumn("score", score.cast(SCORE))
    top = hits.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "service_id", "score", "technician_notes"
    )


def single_term_top_k(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """Top ``k`` chunks for each row of ``queries`` (columns ``query_key, term``) searched alone.

    One pass over the matching postings answers every query; the per-query
    top-k is a rank-limited window.
    """
    hits = index.postings.join(queries, "term")
    df = hits.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("_df"))
    parts = hits.join(df, "term").crossJoin(F.broadcast(_stats_columns(index.stats)))
    scored = parts.select(
        "query_key",
        *KEY,
        _part(F.col("tf").cast("double"), F.col("chunk_tokens").cast("double"), F.col("_df"), F.col("_n"), F.col("_avgdl")).alias("score"),
    )
    order = Window.partitionBy("query_key").orderBy(F.col("score").desc(), *[F.col(c).asc() for c in KEY])
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
