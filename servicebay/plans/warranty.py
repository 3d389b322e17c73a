"""Warranty-analytics jobs over a table folder.

Each job takes the SparkSession and the folder holding the stored tables
(``dealers``, ``vehicles``, ``technicians``, ``vehicle_sales``,
``service``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import cleaning, revenue
from servicebay.sources.tables import read_table


def _facts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "dealers"),
        read_table(spark, root, "vehicle_sales"),
        read_table(spark, root, "service"),
    )


def warranty_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten dealers with the highest warranty share of revenue, flagged at 6%."""
    return revenue.warranty_report(*_facts(spark, root))


def revenue_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales and service revenue streams per dealer with their total."""
    return revenue.revenue_mix(*_facts(spark, root))


def risk_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every dealer with positive revenue, its warranty share and risk flag."""
    return revenue.risk_flags(*_facts(spark, root))


def sales_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Sales revenue and rows per raw sales dealer id."""
    return revenue.sales_by_dealer(read_table(spark, root, "vehicle_sales"))


def service_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Warranty, maintenance and repair amounts per raw servicing dealer id."""
    return revenue.service_by_dealer(read_table(spark, root, "service"))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return revenue.with_risk_flag(revenue.revenue_mix(*_facts(spark, root)))


def warranty_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Warranty share and flagged dealers per region."""
    return revenue.warranty_share_by_region(_flagged(spark, root))


def rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer's warranty-share rank within its region."""
    return revenue.rank_in_region(_flagged(spark, root))


def outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-score of each dealer's warranty share within its region."""
    return revenue.outlier_scores(_flagged(spark, root))


def warranty_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly warranty share and flag per dealer."""
    return revenue.warranty_monthly(*_facts(spark, root))


def claim_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of denied warranty claims per dealer, next to its warranty share and flag."""
    return revenue.claim_denial_rate(*_facts(spark, root))


def suspicious_dealer_technicians(spark: SparkSession, root: str) -> DataFrame:
    """The technicians behind the warranty revenue of each suspicious dealer."""
    return revenue.suspicious_dealer_technicians(*_facts(spark, root), read_table(spark, root, "technicians"))


def flag_history(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative month-by-month warranty share, flag and flag changes per dealer."""
    return revenue.flag_history(*_facts(spark, root))


def analytics_run(spark: SparkSession, extracts: dict[str, str], base: str) -> DataFrame:
    """Load the five CSV extracts, record their row counts, and report warranty risk.

    The loaded tables and their counts are published as one version under
    ``base``; the returned report is computed from the stored tables.
    """
    from servicebay.sources import csv_tables, versioned

    tables = csv_tables.load_star_schema(spark, extracts, base)
    versioned.publish(spark, base, {"row_counts": csv_tables.loaded_row_counts(tables)})
    return revenue.warranty_report(tables["dealers"], tables["vehicle_sales"], tables["service"])


def warranty_risk_clean(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Each dealer's risk flag on the raw and on cleaned records; publishes the cleaned tables at ``base``."""
    from servicebay.session import new_table_path
    from servicebay.sources import versioned

    base = base or new_table_path(spark, "clean")
    dealers, sales, service = _facts(spark, root)
    versioned.publish(
        spark, base, {"vehicle_sales": cleaning.clean_sales(sales, dealers), "service": cleaning.clean_service(service, dealers)}
    )
    clean = [versioned.read_current(spark, base, name) for name in ("vehicle_sales", "service")]
    return cleaning.compare_flags(revenue.risk_flags(dealers, sales, service), revenue.risk_flags(dealers, *clean))
