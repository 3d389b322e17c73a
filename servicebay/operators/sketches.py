"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

These use Spark's mergeable sketches, so every map task summarises its rows
into a fixed-size buffer and only buffers cross the shuffle:

* ``percentile_approx`` keeps a Greenwald-Khanna summary per group; with
  ``accuracy`` 10000 the rank error is at most n / 10000, and the answer is
  always one of the group's values;
* ``approx_count_distinct`` is HyperLogLog++ with a chosen relative standard
  deviation.

Heavy hitters per month are computed exactly: (month, code) pairs are few,
so a partial aggregation collapses the rows before the shuffle and the
per-month top 10 is a bounded window group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.functions.text import fault_codes, month_start
from servicebay.operators.revenue import REPORTED_SERVICE_TYPES

# Quantiles reported for service amounts.
AMOUNT_QUANTILES = (0.5, 0.9, 0.99)
# Rank accuracy of the quantile summary: error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Codes listed per month by the heavy-hitter report.
TOP_CODES = 10


def amount_quantiles(
    service: DataFrame, quantiles: tuple[float, ...] = AMOUNT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of service amounts per reported service type."""
    rows = service.filter(
        F.col("service_type").isin(*REPORTED_SERVICE_TYPES) & F.col("service_amount").isNotNull()
    )
    summary = rows.groupBy("service_type").agg(
        F.percentile_approx("service_amount", list(quantiles), accuracy).alias("_amounts"),
        F.count(F.lit(1)).alias("group_rows"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        "service_type",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_amounts").alias("amount"))).alias("_z"),
        "group_rows",
    ).select("service_type", F.col("_z.q").alias("q"), F.col("_z.amount").alias("amount"), "group_rows")


def distinct_vehicles_per_dealer(service: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicles and exact rows per servicing dealer id."""
    return (
        service.filter(F.col("service_dealer_id").isNotNull())
        .groupBy("service_dealer_id")
        .agg(
            F.approx_count_distinct("chassis_number", rsd).alias("vehicles_est"),
            F.count(F.lit(1)).alias("service_rows"),
        )
    )


def fault_code_heavy_hitters(service: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """The k most frequent fault codes per month with their counts."""
    counts = (
        service.filter(F.col("service_date").isNotNull() & F.col("fault_code").isNotNull())
        .select(month_start(F.col("service_date")).alias("month"), F.explode(fault_codes(F.col("fault_code"))).alias("fault_code"))
        .groupBy("month", "fault_code")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    top = Window.partitionBy("month").orderBy(F.col("est_count").desc(), F.col("fault_code"))
    return counts.withColumn("_r", F.row_number().over(top)).filter(F.col("_r") <= k).drop("_r")
