"""Document jobs: from a stage folder of PDFs to a searchable chunk index.

The pipeline materialises each costly step, so later actions never decode
or chunk again:

1. ``document_ingest``: list the stage's PDFs, extract and label their
   text, and replace the raw text table;
2. ``chunk_table``: cut each document into chunks and replace the chunk
   table;
3. ``search_index``: tokenise the chunks and write the index tables;
4. ``document_search``: run 1-3 and answer a query.

All tables of a run live in one versioned table set: each step publishes a
new version, so reruns replace tables for readers without deleting
anything. The set's folder is given, or a fresh one under the session's
shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.operators import chunks as chunking
from servicebay.operators import documents, freshness, manuals, search
from servicebay.session import materialize, new_table_path
from servicebay.sources import stage, versioned
from servicebay.sources.tables import read_table


@dataclass
class DocumentTables:
    """Where one run of the pipeline published its tables.

    ``base`` is the versioned table set (raw text, chunks and index);
    ``raw_text`` and ``chunks`` are the folders of the published versions.
    """

    base: str
    raw_text: str
    chunks: str

    @property
    def index(self) -> str:
        return self.base


def file_inventory(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every file of the stage folder with its size and modification time."""
    return stage.list_files(spark, stage_root)


def directory_scan(spark: SparkSession, stage_root: str) -> DataFrame:
    """Every non-empty ``.pdf`` file of the stage with its bytes."""
    return stage.scan_pdfs(spark, stage_root)


def text_extraction(spark: SparkSession, stage_root: str) -> DataFrame:
    """Layout text or an error per PDF of the stage."""
    return documents.extract_text(stage.scan_pdfs(spark, stage_root))


def document_ingest(spark: SparkSession, stage_root: str, base: str | None = None) -> DataFrame:
    """Build the raw text table and publish it as a new version; returns the stored table."""
    base = base or new_table_path(spark, "documents")
    documents.write_raw_text(spark, documents.raw_text(stage.scan_pdfs(spark, stage_root)), base)
    return versioned.read_current(spark, base, "raw_text")


def extraction_audit(spark: SparkSession, base: str) -> DataFrame:
    """Text length per stored document, sorted by type and model."""
    return documents.extraction_audit(versioned.read_current(spark, base, "raw_text"))


def chunk_table(spark: SparkSession, base: str) -> DataFrame:
    """Chunk the published raw text table and publish the chunk table; returns the stored table."""
    raw = versioned.read_current(spark, base, "raw_text")
    chunking.write_chunks(spark, chunking.chunk_documents(raw), base)
    return versioned.read_current(spark, base, "chunks")


def search_index(spark: SparkSession, base: str) -> search.Index:
    """Index the published chunk table and publish the index; returns the stored index."""
    search.write_index(spark, search.build_index(versioned.read_current(spark, base, "chunks")), base)
    return search.read_index(spark, base)


def build_document_tables(spark: SparkSession, stage_root: str, base: str | None = None) -> DocumentTables:
    """Ingest, chunk and index a stage folder into the table set at ``base``."""
    base = base or new_table_path(spark, "documents")
    document_ingest(spark, stage_root, base)
    chunk_table(spark, base)
    search_index(spark, base)
    return DocumentTables(
        base, versioned.current_path(spark, base, "raw_text"), versioned.current_path(spark, base, "chunks")
    )


def document_search(
    spark: SparkSession,
    stage_root: str,
    query: str = search.DEFAULT_QUERY,
    limit: int = search.DEFAULT_LIMIT,
    columns: tuple[str, ...] = search.DEFAULT_COLUMNS,
    base: str | None = None,
) -> DataFrame:
    """From a folder of PDFs to the ranked passages answering ``query``."""
    tables = build_document_tables(spark, stage_root, base)
    return search.search(spark, search.read_index(spark, tables.base), query, limit, columns)


def search_topk(
    spark: SparkSession,
    base: str,
    query: str = search.DEFAULT_QUERY,
    limit: int = search.DEFAULT_LIMIT,
    columns: tuple[str, ...] = search.DEFAULT_COLUMNS,
) -> DataFrame:
    """Best chunks of the published index for one query."""
    return search.search(spark, search.read_index(spark, base), query, limit, columns)


def default_filter() -> Column:
    """Service guides of the T4000."""
    return (F.col("model_number") == "T4000") & (F.col("document_type") == "SERVICE_GUIDE")


def search_filtered(
    spark: SparkSession,
    base: str,
    where: Column | None = None,
    query: str = search.DEFAULT_QUERY,
    limit: int = search.DEFAULT_LIMIT,
) -> DataFrame:
    """Best chunks for one query among chunks passing ``where`` (default: T4000 service guides)."""
    where = default_filter() if where is None else where
    return search.search(spark, search.read_index(spark, base), query, limit, search.DEFAULT_COLUMNS, where)


PHRASE_QUERY = 'P0420 diagnostic procedure "oxygen sensor" test'


def search_phrase(spark: SparkSession, base: str, query: str = PHRASE_QUERY, limit: int = search.DEFAULT_LIMIT) -> DataFrame:
    """Best chunks of the published index that hold every quoted phrase of ``query`` word by word."""
    positions = versioned.read_current(spark, base, search.POSITIONS)
    return search.search_phrases(spark, search.read_index(spark, base), positions, query, limit)


def search_json(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """JSON responses (or errors) for a table of search requests."""
    return search.answer_requests(requests, search.read_index(spark, base))


# Jobs that read the upload log (``doc_files``) of a table folder directly.


def document_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Type, title and model for every distinct PDF path in the upload log."""
    return documents.document_metadata(read_table(spark, root, "doc_files"))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Present files whose bytes equal another present file's."""
    log = read_table(spark, root, "doc_files").withColumn("content", F.sha2("content", 256))
    return documents.duplicate_files(stage.stage_files(log.withColumnRenamed("content", "digest")))


def model_doc_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles, guides and policies per truck model."""
    present = stage.stage_files(read_table(spark, root, "doc_files").drop("size", "content"))
    return documents.model_doc_coverage(spark, read_table(spark, root, "vehicles"), present)


def search_index_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per index batch, how long its files waited to become searchable, and the files overdue then."""
    return freshness.index_lag(read_table(spark, root, "index_batches"), read_table(spark, root, "doc_files"))


def search_request_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validity and first problem of every logged search request."""
    return search.request_audit(read_table(spark, root, "search_requests"))


def text_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of the ``documents`` table's texts."""
    return chunking.chunk_texts(read_table(spark, root, "documents"))


def notes_search(spark: SparkSession, root: str) -> DataFrame:
    """Keyword search over technicians' notes."""
    return search.notes_search(spark, read_table(spark, root, "service"))


def fault_code_guides(spark: SparkSession, service: DataFrame, index_path: str, k: int = 3) -> DataFrame:
    """For every fault code in the service records, the ``k`` best manual passages."""
    from servicebay.functions.text import fault_codes

    # Read by the search and by the result: counted once.
    codes = materialize(
        service.filter(F.col("fault_code").isNotNull())
        .select("service_id", F.explode(fault_codes(F.col("fault_code"))).alias("fault_code"))
        .groupBy("fault_code")
        .agg(F.count_distinct("service_id").alias("events"))
    )
    queries = codes.select(F.col("fault_code").alias("query_key"), F.lower("fault_code").alias("term"))
    hits = search.single_term_top_k(search.read_index(spark, index_path), queries, k)
    return hits.join(codes, hits["query_key"] == codes["fault_code"]).select(
        "fault_code", "events", "rank", *search.KEY, F.col("score").cast(search.SCORE).alias("score")
    )


def manual_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sections added, removed or reworded in each new version of a document."""
    return manuals.section_changes(manuals.version_texts(read_table(spark, root, "doc_files")))
