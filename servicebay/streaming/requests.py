"""Answering search requests as they arrive, exactly once per request id.

Structured Streaming's ``dropDuplicates`` keeps every answered id in its
checkpointed state store, so repeats of an id are dropped even across
restarts. Each micro-batch attempt writes its answers to a fresh folder; a
replayed batch writes the same answers again, and readers keep one answer
per request id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from servicebay.operators import search


def start(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    index: search.Index,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    firsts = reader.parquet(source).dropDuplicates(["request_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batch_{batch_id:010d}_{uuid.uuid4().hex[:8]}"
        search.answer_requests(batch, index).write.mode("errorifexists").parquet(folder)

    writer = firsts.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def answers(spark: SparkSession, out: str) -> DataFrame:
    """All answers written so far: ``request_id, response, error`` (one per id)."""
    return spark.read.parquet(f"{out}/batch_*").select("request_id", "response", "error").dropDuplicates(["request_id"])
