"""Jobs that hold warranty claims against the warranty policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import claims, quality, revenue, timelines
from servicebay.sources import versioned
from servicebay.sources.tables import read_tables


def claims_outside_coverage(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Replaced parts in the claims of ``root`` that no policy in the raw text table at ``base`` covers any more.

    The coverage terms read from the policies are published there as ``coverage_terms``.
    """
    terms = claims.coverage_terms(versioned.read_current(spark, base, "raw_text"))
    versioned.publish(spark, base, {"coverage_terms": terms})
    tables = read_tables(spark, root, "vehicles", "vehicle_sales", "service")
    return claims.claims_outside_coverage(versioned.read_current(spark, base, "coverage_terms"), *tables.values())


def warranty_claim_audit(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The warranty claims worth examining, each with what speaks against it and its dealer's risk flag."""
    tables = read_tables(spark, root, "dealers", "technicians", "vehicle_sales", "service")
    dealers, technicians, sales, service = tables.values()
    findings = {
        "COVERAGE": claims_outside_coverage(spark, root, base),
        "BEFORE_SALE": quality.service_before_sale(service, sales),
        "MILEAGE": quality.mileage_rollbacks(service),
        "COMEBACK": timelines.comebacks(service),
    }
    mismatches = quality.technician_dealer_mismatch(service, technicians)
    return claims.claim_audit(service, findings, mismatches, revenue.risk_flags(dealers, sales, service))
