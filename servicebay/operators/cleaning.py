"""Cleaned sales and service records, and the dealer risk report before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.operators import revenue

BLANKS = " \t"


def tidy_ids(facts: DataFrame, column: str, dealers: DataFrame) -> DataFrame:
    """Dealer ids that match no dealer exactly, trimmed and in upper case; others stay as they are."""
    known = dealers.select(F.col("dealer_id").alias(column), F.lit(True).alias("_known")).filter(F.col(column).isNotNull()).distinct()
    tidy = F.when(F.col("_known"), F.col(column)).otherwise(F.upper(F.trim(column, F.lit(BLANKS))))
    return facts.join(known, column, "left").withColumn(column, tidy).select(*facts.columns)


def clean_sales(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Sales with tidy dealer ids and without repeated rows."""
    return tidy_ids(sales, "sales_dealer_id", dealers).distinct()


def clean_service(service: DataFrame, dealers: DataFrame) -> DataFrame:
    """Service records with tidy dealer ids and types, and one row for copies that differ in claim status only."""
    tidy = tidy_ids(service, "service_dealer_id", dealers)
    tidy = tidy.withColumn("service_type", F.upper(F.trim("service_type", F.lit(BLANKS))))
    return tidy.dropDuplicates([c for c in tidy.columns if c != "claim_status"])


def compare_flags(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Revenue, warranty share and risk flag of each dealer on raw and on cleaned tables, from two risk reports."""

    def named(flags: DataFrame, prefix: str) -> DataFrame:
        return flags.select(
            "dealer_id",
            F.col("total_revenue").alias(f"{prefix}_revenue"),
            F.col("warranty_pct").alias(f"{prefix}_pct"),
            F.col("risk_flag").alias(f"{prefix}_flag"),
        )

    return named(raw, "raw").join(named(clean, "clean"), "dealer_id", "full")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_TIDY_ID = "CASE WHEN {c} IN (SELECT dealer_id FROM dealers WHERE dealer_id IS NOT NULL) THEN {c} ELSE upper(trim({c}, ' \t')) END"
_FLAGS = f"(WITH {revenue.FLAGS_CTE} SELECT * FROM flags)"

WARRANTY_RISK_CLEAN_SQL = f"""WITH
clean_sales AS (SELECT DISTINCT * REPLACE ({_TIDY_ID.format(c="sales_dealer_id")} AS sales_dealer_id) FROM vehicle_sales),
clean_service AS (SELECT DISTINCT * EXCLUDE (claim_status) REPLACE ({_TIDY_ID.format(c="service_dealer_id")} AS service_dealer_id,
  upper(trim(service_type, ' \t')) AS service_type) FROM service),
r AS {_FLAGS},
c AS {_FLAGS.replace("FROM vehicle_sales", "FROM clean_sales").replace("FROM service ", "FROM clean_service ")}
SELECT COALESCE(r.dealer_id, c.dealer_id) AS dealer_id, r.total_revenue AS raw_revenue, r.warranty_pct AS raw_pct, r.risk_flag AS raw_flag,
  c.total_revenue AS clean_revenue, c.warranty_pct AS clean_pct, c.risk_flag AS clean_flag
FROM r FULL OUTER JOIN c ON r.dealer_id = c.dealer_id"""
