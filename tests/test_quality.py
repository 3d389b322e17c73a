"""Data-quality jobs against their SQL statements and planted violations."""

from __future__ import annotations

from datetime import date

import pytest

from table_helpers import ODD, SMALL, assert_matches_sql, rows_of
from servicebay.operators import quality
from servicebay.plans import quality as jobs

CASES = [
    (jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (jobs.row_count_reconcile, quality.ROW_COUNT_RECONCILE_SQL),
    (jobs.primary_key_check, quality.PRIMARY_KEY_CHECK_SQL),
    (jobs.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL),
    (jobs.column_type_check, quality.COLUMN_TYPE_CHECK_SQL),
    (jobs.service_type_audit, quality.SERVICE_TYPE_AUDIT_SQL),
    (jobs.unattributed_revenue, quality.UNATTRIBUTED_REVENUE_SQL),
    (jobs.service_before_sale_check, quality.SERVICE_BEFORE_SALE_CHECK_SQL),
    (jobs.mileage_rollback_check, quality.MILEAGE_ROLLBACK_CHECK_SQL),
    (jobs.technician_dealer_mismatch, quality.TECHNICIAN_DEALER_MISMATCH_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_planted_key_violations(spark):
    dealers = spark.createDataFrame(
        [("D1", "a", "r"), ("D1", "b", "r"), (None, "c", "r"), ("D2", "d", "r")],
        "dealer_id string, dealer_name string, region string",
    )
    empty_v = spark.createDataFrame([], "chassis_number string")
    empty_t = spark.createDataFrame([], "technician_id string, current_dealer_id string")
    service = spark.createDataFrame(
        [(1, "CH1", "D1 ", None), (1, "CH1", "D1 ", None), (2, None, None, None)],
        "service_id bigint, chassis_number string, service_dealer_id string, technician_id string",
    )
    sales = spark.createDataFrame([], "chassis_number string, sales_dealer_id string")
    tables = {"dealers": dealers, "vehicles": empty_v, "technicians": empty_t, "service": service,
              "vehicle_sales": sales}
    pk = sorted(rows_of(quality.primary_key_violations(tables)), key=str)
    assert pk == sorted(
        [("dealers", "D1", "DUPLICATE", 2), ("dealers", None, "NULL", 1), ("service", "1", "DUPLICATE", 2)], key=str
    )
    fk = sorted(rows_of(quality.foreign_key_violations(tables)), key=str)
    # The padded id 'D1 ' is not 'D1'; NULL references are not violations.
    assert fk == [("service", "chassis_number", "CH1", 2), ("service", "service_dealer_id", "D1 ", 2)]


def test_mileage_same_day_not_compared(spark):
    svc = spark.createDataFrame(
        [(1, "C", date(2020, 1, 1), 100), (2, "C", date(2020, 1, 1), 50), (3, "C", date(2020, 1, 2), 90),
         (4, "C", date(2020, 1, 3), 120)],
        "service_id bigint, chassis_number string, service_date date, mileage int",
    )
    got = rows_of(quality.mileage_rollbacks(svc))
    assert got == [(3, "C", date(2020, 1, 2), 90, 100)]
