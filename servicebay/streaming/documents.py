"""Keeping the raw text table (and the keyword index) current as files arrive.

The upload log is read as a stream of file versions. Each micro-batch:

1. keeps, per path, the batch's latest version (``max_by`` on uploaded_at);
2. compares it with the stored state of those paths: only a version newer
   than the stored one changes anything, so late older versions and
   replayed batches are no-ops;
3. extracts text for the new versions that are present PDFs (removed files
   become tombstones that still block older versions);
4. optionally re-chunks the changed documents and replaces their chunks and
   postings in the index;
5. publishes state and index together.

Progress is checkpointed by Structured Streaming; state and index are tables
of changes, so a batch writes only what it changes. A stream started
with a new checkpoint on existing state reads the log again and changes
nothing until newer versions come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from servicebay.functions.labels import is_pdf, labelled
from servicebay.operators import chunks as chunking
from servicebay.operators import documents
from servicebay.operators.refresh import KEY, IndexStore
from servicebay.session import work_root
from servicebay.sources import changes

RAW_STATE_SCHEMA = StructType(
    [
        StructField("relative_path", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("removed_at", TimestampNTZType()),
        StructField("size", LongType()),
        StructField("document_type", StringType()),
        StructField("document_title", StringType()),
        StructField("model_number", StringType()),
        StructField("extracted_text", StringType()),
        StructField("error", StringType()),
    ]
)
# Half of the one-hour freshness target, leaving time for the batch itself.
DEFAULT_TRIGGER = "30 minutes"


class DocumentState:
    """Per-path latest file version with its extracted text, plus an optional index."""

    def __init__(self, spark: SparkSession, base: str, with_index: bool = False):
        self.spark = spark
        self.base = base
        self.state = changes.ChangingTable(spark, base, "raw_state", RAW_STATE_SCHEMA, ["relative_path"])
        self.index = IndexStore(spark, base) if with_index else None

    def raw_text(self) -> DataFrame:
        """The raw text table of the current stage."""
        present = self.state.read().filter(
            F.col("removed_at").isNull() & is_pdf(F.col("relative_path")) & (F.col("size") > 0)
        )
        return present.select(*documents.RAW_TEXT_COLUMNS)

    def apply_batch(self, versions: DataFrame) -> None:
        """Fold one batch of file versions into state (and index)."""
        work_root(self.spark)
        latest = versions.groupBy("relative_path").agg(
            F.max_by(F.struct("uploaded_at", "removed_at", "size", "content"), "uploaded_at").alias("_v")
        ).select("relative_path", "_v.*")
        prior = self.state.read().select("relative_path", F.col("uploaded_at").alias("_prior_at"))
        newer = latest.join(prior, "relative_path", "left").filter(
            F.col("_prior_at").isNull() | (F.col("uploaded_at") > F.col("_prior_at"))
        )
        readable = newer.filter(
            F.col("removed_at").isNull() & is_pdf(F.col("relative_path")) & (F.col("size") > 0)
        )
        extracted = documents.extract_text(readable.select("relative_path", "content"))
        rows = (
            newer.select("relative_path", "uploaded_at", "removed_at", "size")
            .join(extracted, "relative_path", "left")
            .select(
                "relative_path",
                "uploaded_at",
                "removed_at",
                "size",
                *labelled(F.col("relative_path")),
                F.col("content").alias("extracted_text"),
                "error",
            )
            .checkpoint()
        )
        if rows.isEmpty():
            return
        paths = rows.select("relative_path")
        change = changes.next_change(self.spark, self.base)
        self.state.replace(change, rows, paths)
        if self.index is not None:
            present = rows.filter(
                F.col("removed_at").isNull() & is_pdf(F.col("relative_path")) & (F.col("size") > 0)
            )
            new_chunks = chunking.chunk_documents(present.select(*documents.RAW_TEXT_COLUMNS)).checkpoint()
            old_keys = self.index.chunks.read().join(paths, "relative_path", "left_semi")
            replaced = old_keys.select(*KEY).unionByName(new_chunks.select(*KEY))
            self.index.update(change, new_chunks, replaced)
        changes.complete(self.spark, self.base, change)


def start(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    state: DocumentState,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the maintenance stream over a folder of upload-log Parquet files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply_batch(batch)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
