"""Data-quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import quality, quarantine
from servicebay.session import new_table_path
from servicebay.sources.tables import STAR_TABLES, read_table, read_tables


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each star table."""
    return quality.row_counts(read_tables(spark, root, *STAR_TABLES))


def row_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Actual against expected row counts of the star tables."""
    return quality.reconcile_counts(spark, quality.row_counts(read_tables(spark, root, *STAR_TABLES)))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL and duplicate primary keys."""
    return quality.primary_key_violations(read_tables(spark, root, *STAR_TABLES))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """References without a parent row."""
    return quality.foreign_key_violations(read_tables(spark, root, *STAR_TABLES))


def column_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared text lengths against the stored values."""
    return quality.length_violations(read_tables(spark, root, *STAR_TABLES))


def service_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw service types with rows, amounts and whether the report counts them."""
    return quality.service_type_audit(read_table(spark, root, "service"))


def unattributed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue the dealer report drops because its dealer id is NULL or unknown."""
    t = read_tables(spark, root, "dealers", "vehicle_sales", "service")
    return quality.unattributed_revenue(t["dealers"], t["vehicle_sales"], t["service"])


def service_before_sale_check(spark: SparkSession, root: str) -> DataFrame:
    """Service events dated before the vehicle's first sale."""
    return quality.service_before_sale(read_table(spark, root, "service"), read_table(spark, root, "vehicle_sales"))


def mileage_rollback_check(spark: SparkSession, root: str) -> DataFrame:
    """Odometer readings below an earlier day's reading of the same vehicle."""
    return quality.mileage_rollbacks(read_table(spark, root, "service"))


def technician_dealer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Work booked by technicians of another (or no) current dealer."""
    return quality.technician_dealer_mismatch(
        read_table(spark, root, "service"), read_table(spark, root, "technicians")
    )


def service_load_quarantine(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load the service records that keep the declared rules and set the others aside; returns a verdict per service id."""
    parents = read_tables(spark, root, "vehicles", "dealers", "technicians")
    return quarantine.load_checked(spark, read_table(spark, root, "service"), parents, base or new_table_path(spark, "checked"))
