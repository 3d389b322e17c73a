"""Document jobs: labels, text extraction, the raw text table, audits and duplicates.

Text extraction is the only step that runs Python on the rows: a
``mapInArrow`` task decodes the PDF bytes of its partition with the
layout-text helper and returns text or an error per file, so one unreadable
file never fails the job. Labels, audits and duplicate detection are
built-in expressions and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.functions.labels import MODELS, SERVICE_GUIDE, WARRANTY_POLICY, is_pdf, labelled
from servicebay.functions.pdf import PdfError, layout_text
from servicebay.sources import versioned

RAW_TEXT_COLUMNS = ("relative_path", "document_type", "document_title", "model_number", "extracted_text")
# Files whose texts an extracting task holds at a time.
FILES_AT_ONCE = 64


def document_metadata(paths: DataFrame) -> DataFrame:
    """Type, title and model for every distinct ``.pdf`` path."""
    pdfs = paths.select("relative_path").filter(is_pdf(F.col("relative_path"))).distinct()
    return pdfs.select("relative_path", *labelled(F.col("relative_path")))


def extract_text(files: DataFrame, key: Sequence[str] = ("relative_path",)) -> DataFrame:
    """Layout text or an error per file: ``key..., content, error`` from rows of ``key..., content``.

    Texts leave the task for every ``FILES_AT_ONCE`` files, so its memory doesn't grow with the number of files.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), FILES_AT_ONCE):
                part = batch.slice(first, FILES_AT_ONCE)
                texts, errors = zip(*(_decode(data) for data in part.column("content").to_pylist()), strict=True)
                columns = [*(part.column(c) for c in key), pa.array(texts, pa.string()), pa.array(errors, pa.string())]
                yield pa.record_batch(columns, [*key, "content", "error"])

    kinds = [f"{c} {files.schema[c].dataType.simpleString()}" for c in key]
    return files.select(*key, "content").mapInArrow(decode, ", ".join([*kinds, "content string", "error string"]))


def _decode(data: bytes | None) -> tuple[str | None, str | None]:
    """The text of a PDF file, or the reason why it has none."""
    try:
        return layout_text(bytes(data)), None
    except PdfError as e:
        return None, str(e) or "unreadable PDF"
    except Exception as e:  # any decoder failure is recorded per file
        return None, f"unreadable PDF: {type(e).__name__}: {e}"


def raw_text(files: DataFrame) -> DataFrame:
    """The raw text table: labels from the path plus the extracted text (NULL if unreadable)."""
    extracted = extract_text(files)
    return extracted.select(
        "relative_path", *labelled(F.col("relative_path")), F.col("content").alias("extracted_text")
    )


def write_raw_text(spark: SparkSession, raw: DataFrame, base: str) -> None:
    """Publish ``raw`` as the new version of the raw text table of the table set at ``base``."""
    versioned.publish(spark, base, {"raw_text": raw.select(*RAW_TEXT_COLUMNS)})


def extraction_audit(raw: DataFrame) -> DataFrame:
    """Type, title, model and text length per document, sorted by type then model (NULLs last)."""
    return raw.select(
        "relative_path",
        "document_type",
        "document_title",
        "model_number",
        F.length("extracted_text").alias("text_length"),
    ).orderBy(F.col("document_type").asc_nulls_last(), F.col("model_number").asc_nulls_last())


def duplicate_files(present: DataFrame) -> DataFrame:
    """Present files whose bytes equal another present file's.

    ``present`` holds ``relative_path, size`` and the SHA-256 ``digest`` of the
    content. Files are grouped by size and digest; the groups are
    aggregated first and joined back, so a large group of copies (every
    empty file, for example) never gathers in one window partition.
    """
    groups = (
        present.groupBy("size", "digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("relative_path").alias("group_path"))
        .filter(F.col("group_size") > 1)
    )
    return present.join(groups, ["size", "digest"]).select("relative_path", "group_path", "group_size")


def model_doc_coverage(spark: SparkSession, vehicles: DataFrame, present: DataFrame) -> DataFrame:
    """Vehicles, service guides and warranty policies per truck model."""
    models = spark.createDataFrame([(m,) for m in MODELS], "model string")
    fleet = vehicles.groupBy("model").agg(F.count(F.lit(1)).alias("vehicles"))
    docs = (
        present.filter(is_pdf(F.col("relative_path")))
        .select(*labelled(F.col("relative_path")))
        .groupBy(F.col("model_number").alias("model"))
        .agg(
            F.count(F.when(F.col("document_type") == SERVICE_GUIDE, 1)).alias("guides"),
            F.count(F.when(F.col("document_type") == WARRANTY_POLICY, 1)).alias("policies"),
        )
    )
    joined = models.join(fleet, "model", "left").join(docs, "model", "left")
    return joined.select(
        "model",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("vehicles", "guides", "policies")],
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_STAGE_CTE = """
latest AS (
  SELECT relative_path, arg_max(removed_at, uploaded_at) AS removed_at,
         arg_max(size, uploaded_at) AS size, arg_max(content, uploaded_at) AS content
  FROM doc_files GROUP BY relative_path
),
present AS (SELECT * FROM latest WHERE removed_at IS NULL)"""

DUPLICATE_FILES_SQL = f"""WITH {_STAGE_CTE},
g AS (
  SELECT content, COUNT(*) AS group_size, MIN(relative_path) AS group_path
  FROM present GROUP BY content HAVING COUNT(*) > 1
)
SELECT p.relative_path, g.group_path, g.group_size FROM present p JOIN g ON g.content = p.content"""

# The stage as a listing: present files with their sizes (the modification time is not compared).
STAGE_LISTING_SQL = f"WITH {_STAGE_CTE} SELECT relative_path, size FROM present"
