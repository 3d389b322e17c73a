"""Trucks that have gone too long without service, reported as records arrive.

Each truck's service days are kept in a table of changes, and so are the reports. A batch adds its days to them and
compares what is overdue before and after. Time passes with the latest service date in the stream, so a truck is
reported once its time is up, without a record of its own.

Late records count, however old. They can fill a gap, which withdraws its report, or move the date of the next
service, which corrects it. Days and reports become visible together. A repeated batch or a restart finds its days
known and changes nothing.

A batch reads the days of all trucks, one row for each truck, and compares them inside that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType, StructField, StructType

from servicebay.session import materialize
from servicebay.sources import changes

INTERVAL_DAYS = 365
REPORT_SCHEMA = StructType(
    [StructField("chassis_number", StringType()), *[StructField(c, DateType()) for c in ("last_service", "overdue_since", "next_service")]]
)
KEY = ["chassis_number", "last_service"]
# Days count from 1970 and are in order.
DAYS_SCHEMA = StructType([StructField("chassis_number", StringType()), StructField("days", ArrayType(IntegerType()))])


def _table(spark: SparkSession, out: str) -> changes.ChangingTable:
    return changes.ChangingTable(spark, out, "overdue", REPORT_SCHEMA, KEY)


def overdue_trucks(spark: SparkSession, out: str) -> DataFrame:
    """The reports that hold now: ``chassis_number, last_service, overdue_since, next_service``."""
    return _table(spark, out).read()


def _gaps(days: str, latest: int | None, interval_days: int) -> Column:
    """``last, next`` of each service day that no other follows in time; ``next`` is NULL while there is none."""
    spans = F.transform(days, lambda day, k: F.struct(day.alias("last"), F.get(days, k + 1).alias("next")))
    return F.filter(spans, lambda s: F.coalesce(s["next"], F.lit(latest).cast("int")) - s["last"] > interval_days)


def _apply_batch(spark: SparkSession, out: str, batch: DataFrame, interval_days: int) -> None:
    """Add the ``chassis_number, day`` of a batch to the stored days, and bring the reports up to date."""
    services = changes.ChangingTable(spark, out, "services", DAYS_SCHEMA, ["chassis_number"])
    known = services.read().select("chassis_number", F.col("days").alias("known"))
    arrived = batch.groupBy("chassis_number").agg(F.collect_set("day").alias("arrived"))
    old, new = (F.coalesce(c, F.array().cast("array<int>")) for c in ("known", "arrived"))
    trucks = materialize(
        known.join(arrived, "chassis_number", "full").select(
            "chassis_number", old.alias("known"), F.array_sort(F.array_union(old, new)).alias("days")
        )
    )
    before, now = trucks.agg(F.max(F.array_max("known")), F.max(F.array_max("days"))).first()
    gaps = trucks.select(
        "chassis_number", _gaps("known", before, interval_days).alias("before"), _gaps("days", now, interval_days).alias("after")
    )
    reported = F.transform(F.array_except("after", "before"), lambda r: F.struct(r["last"], r["next"], F.lit(False).alias("withdrawn")))
    withdrawn = F.transform(
        F.array_except("before.last", "after.last"),
        lambda last: F.struct(last.alias("last"), F.lit(None).cast("int").alias("next"), F.lit(True).alias("withdrawn")),
    )
    found = gaps.select("chassis_number", F.inline(F.concat(reported, withdrawn))).select(
        "chassis_number",
        F.date_from_unix_date("last").alias("last_service"),
        F.date_from_unix_date(F.col("last") + interval_days + 1).alias("overdue_since"),
        F.date_from_unix_date("next").alias("next_service"),
        "withdrawn",
    )
    changed = trucks.filter(F.size("days") > F.size("known"))
    change = changes.next_change(spark, out)
    services.replace(change, changed, changed)
    _table(spark, out).replace(change, found.filter("not withdrawn"), found)
    changes.complete(spark, out, change)


def start(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    out: str,
    checkpoint: str,
    *,
    interval_days: int = INTERVAL_DAYS,
    available_now: bool = False,
    trigger: str = "1 hour",
) -> StreamingQuery:
    """Start the watch over a folder of service records; its reports are kept under ``out``."""
    service = spark.readStream.schema(schema).parquet(source)
    dated = service.filter(F.col("service_date").isNotNull() & F.col("chassis_number").isNotNull()).select(
        "chassis_number", F.unix_date("service_date").alias("day")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(spark, out, batch, interval_days)

    writer = dated.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

OVERDUE_SQL = f"""WITH days AS (SELECT DISTINCT chassis_number, service_date FROM service WHERE chassis_number IS NOT NULL AND service_date IS NOT NULL),
spans AS (SELECT *, LEAD(service_date) OVER (PARTITION BY chassis_number ORDER BY service_date) AS next_service,
  (SELECT MAX(service_date) FROM service WHERE chassis_number IS NOT NULL) AS latest FROM days)
SELECT chassis_number, service_date AS last_service, service_date + {INTERVAL_DAYS + 1} AS overdue_since, next_service
FROM spans WHERE COALESCE(next_service, latest) - service_date > {INTERVAL_DAYS}"""
