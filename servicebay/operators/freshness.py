"""How soon uploaded manuals become searchable, from the log of the index batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicebay.functions.labels import is_pdf

VERSION = ["relative_path", "uploaded_at"]
# A file should be searchable within this time of its upload.
TARGET = "interval 1 hour"


def _whole_seconds(span: Column) -> Column:
    """Seconds of a time span, rounded down, whatever the session's time zone."""
    parts = [(86_400, "DAY"), (3_600, "HOUR"), (60, "MINUTE"), (1, "SECOND")]
    return F.floor(sum((F.extract(F.lit(unit), span) * size for size, unit in parts), F.lit(0))).cast("long")


def _changes_before(events: DataFrame, unit: str, *within: str) -> DataFrame:
    """For each ``unit``, the sum of ``change`` over earlier units of the same ``within``: ``before_<unit>``."""
    earlier = Window.partitionBy(*within).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    sums = events.groupBy(*within, unit).agg(F.sum("change").alias("change"))
    return sums.select(*within, unit, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias(f"before_{unit}"))


def index_lag(batches: DataFrame, doc_files: DataFrame) -> DataFrame:
    """Per index batch, the lag of the files it made searchable and the files overdue at that time.

    A file version counts in its first batch only. It is overdue from one hour
    after its upload until a batch takes it in, a newer version replaces it or it
    is removed. Starts and ends of these spans are summed up by time, minute and day
    first, so that no task orders more than the days, the minutes of a day or the times within a minute.
    """
    target = F.expr(TARGET)
    first = (
        batches.select("batch_id", "published_at", F.explode("files").alias("file"))
        .select("batch_id", "published_at", "file.*")
        .filter("relative_path is not null and uploaded_at is not null")
        .groupBy(*VERSION)
        .agg(F.min(F.struct("published_at", "batch_id")).alias("_first"))
        .select(*VERSION, "_first.*")
    )
    lag = F.col("published_at") - F.col("uploaded_at")
    taken = first.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("new_files"),
        _whole_seconds(F.max(lag)).alias("max_lag_seconds"),
        F.count_if(lag > target).alias("late_files"),
    )

    newer = F.lead("uploaded_at").over(Window.partitionBy("relative_path").orderBy("uploaded_at"))
    versions = doc_files.filter(is_pdf(F.col("relative_path"))).select(*VERSION, "removed_at").distinct()
    spans = (
        versions.withColumn("_newer", newer)
        .join(first.select(*VERSION, "published_at"), VERSION, "left")
        .select((F.col("uploaded_at") + target).alias("start"), F.least("_newer", "removed_at", "published_at").alias("end"))
        .filter("end is null or start < end")
    )
    # At equal times a span that ends no longer counts for a batch, and one that starts does not count yet.
    changes = (
        spans.filter("end is not null").select(F.col("end").alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("change"))
        .unionByName(spans.select(F.col("start").alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("change")))
        .groupBy("at", "turn").agg(F.sum("change").alias("change"))
    )
    events = (
        changes.withColumn("batch_id", F.lit(None).cast("long"))
        .unionByName(batches.select(F.col("published_at").alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("change"), "batch_id"))
        .withColumns({"day": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    )
    minutes = _changes_before(events, "minute", "day")
    days = _changes_before(events, "day")
    so_far = Window.partitionBy("day", "minute").orderBy("at", "turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("within", F.sum("change").over(so_far)).filter("turn = 1").join(minutes, ["day", "minute"]).join(days, "day")
    overdue = counted.select("batch_id", (F.col("before_day") + F.col("before_minute") + F.col("within")).alias("overdue_files"))
    return (
        batches.select("batch_id", "published_at").join(taken, "batch_id", "left").join(overdue, "batch_id")
        .select(
            "batch_id",
            "published_at",
            F.coalesce("new_files", F.lit(0)).alias("new_files"),
            "max_lag_seconds",
            F.coalesce("late_files", F.lit(0)).alias("late_files"),
            "overdue_files",
        )
    )


SEARCH_INDEX_LAG_SQL = """
WITH entries AS (
  SELECT batch_id, published_at, f.relative_path AS relative_path, f.uploaded_at AS uploaded_at
  FROM (SELECT batch_id, published_at, unnest(files) AS f FROM index_batches)
),
first AS (
  SELECT * FROM entries WHERE relative_path IS NOT NULL AND uploaded_at IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY relative_path, uploaded_at ORDER BY published_at, batch_id) = 1
),
overdue AS (
  SELECT b.batch_id, COUNT(DISTINCT (d.relative_path, d.uploaded_at)) AS n
  FROM index_batches b JOIN doc_files d ON d.uploaded_at < b.published_at - INTERVAL 1 HOUR
  WHERE d.relative_path LIKE '%.pdf' AND (d.removed_at IS NULL OR d.removed_at > b.published_at)
    AND NOT EXISTS (SELECT 1 FROM doc_files n WHERE n.relative_path = d.relative_path
                    AND n.uploaded_at > d.uploaded_at AND n.uploaded_at <= b.published_at)
    AND NOT EXISTS (SELECT 1 FROM first f WHERE f.relative_path = d.relative_path
                    AND f.uploaded_at = d.uploaded_at AND f.published_at <= b.published_at)
  GROUP BY b.batch_id
)
SELECT b.batch_id, b.published_at, COUNT(f.batch_id) AS new_files,
       CAST(floor(epoch(MAX(b.published_at - f.uploaded_at))) AS BIGINT) AS max_lag_seconds,
       COUNT(*) FILTER (WHERE b.published_at - f.uploaded_at > INTERVAL 1 HOUR) AS late_files,
       COALESCE(ANY_VALUE(o.n), 0) AS overdue_files
FROM index_batches b LEFT JOIN first f USING (batch_id) LEFT JOIN overdue o USING (batch_id)
GROUP BY b.batch_id, b.published_at"""
