"""Revenue aggregates maintained from streams of sales and service records.

Both jobs use Structured Streaming's stateful aggregation: partial sums per
group live in the checkpointed state store, so every record counts once
however the input is batched and however often the query restarts. There
is no watermark, because late records must still update their group; the
state holds one row per group (dealer, or dealer and month), which the
dealer count and the time span bound.

* The revenue mix keeps one row per raw dealer id and republishes the whole
  (small) mix after each batch.
* The monthly amounts emit only the groups a batch changed ("update"
  mode) and write them as one change of a table, so late records rewrite the
  months they belong to.

A repeated batch publishes the same amounts once more, and a stream started
with a new checkpoint on existing output continues from its last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from servicebay.functions.text import month_start
from servicebay.operators import revenue
from servicebay.session import materialize
from servicebay.sources import changes, versioned

MONEY = DecimalType(20, 2)
MONTHLY_SCHEMA = StructType(
    [
        StructField("service_dealer_id", StringType()),
        StructField("month", DateType()),
        StructField("warranty_amount", MONEY),
        StructField("maintenance_amount", MONEY),
        StructField("repair_amount", MONEY),
        StructField("service_rows", LongType()),
    ]
)


def _reader(spark: SparkSession, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def _trigger(writer, available_now: bool, trigger: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)


def start_mix(
    spark: SparkSession,
    sales_source: str,
    service_source: str,
    sales_schema,
    service_schema,
    dealers: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger: str = "5 minutes",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the per-dealer revenue mix under ``out`` (a versioned table named ``mix``)."""
    sales = _reader(spark, sales_schema, files_per_batch).parquet(sales_source)
    service = _reader(spark, service_schema, files_per_batch).parquet(service_source)
    sums = revenue.revenue_facts(sales, service).groupBy("dealer_id").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in revenue.STREAMS]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        mix = revenue.mix_from_sums(dealers, batch)
        versioned.publish(spark, out, {"mix": mix})

    writer = sums.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger).start()


def current_mix(spark: SparkSession, out: str) -> DataFrame:
    return versioned.read_current(spark, out, "mix")


def monthly_table(spark: SparkSession, out: str) -> changes.ChangingTable:
    return changes.ChangingTable(spark, out, "monthly", MONTHLY_SCHEMA, ["service_dealer_id", "month"])


def start_monthly(
    spark: SparkSession,
    service_source: str,
    service_schema,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    trigger: str = "5 minutes",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain monthly amounts per (raw dealer id, month) under ``out``."""
    service = _reader(spark, service_schema, files_per_batch).parquet(service_source)
    dated = service.filter(F.col("service_date").isNotNull())

    def amount(t: str):
        return F.coalesce(F.sum(F.when(F.col("service_type") == t, F.col("service_amount"))), F.lit(0)).cast(MONEY)

    sums = dated.groupBy("service_dealer_id", month_start(F.col("service_date")).alias("month")).agg(
        amount("WARRANTY").alias("warranty_amount"),
        amount("MAINTENANCE").alias("maintenance_amount"),
        amount("REPAIR").alias("repair_amount"),
        F.count(F.lit(1)).alias("service_rows"),
    )
    table = monthly_table(spark, out)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored once: the keys and the rows are written apart, and a stateful batch is costly to repeat.
        rows = materialize(batch.select(*MONTHLY_SCHEMA.fieldNames()))
        change = changes.next_change(spark, out)
        table.replace(change, rows, rows)
        changes.complete(spark, out, change)

    writer = sums.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger).start()
