"""Fleet statistics and service timelines against their SQL statements."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from table_helpers import ODD, SMALL, TINY, assert_matches_sql, rows_of
from servicebay.operators import fleet, freshness, timelines
from servicebay.plans import documents as document_jobs
from servicebay.plans import fleet as jobs
from servicebay.sources.tables import read_table

CASES = [
    (jobs.fault_code_by_model, fleet.FAULT_CODE_BY_MODEL_SQL),
    (jobs.repeat_repair, timelines.REPEAT_REPAIR_SQL),
    (jobs.technician_comeback_rate, timelines.TECHNICIAN_COMEBACK_RATE_SQL),
    (document_jobs.search_index_lag, freshness.SEARCH_INDEX_LAG_SQL),
    (jobs.technician_warranty_share, fleet.TECHNICIAN_WARRANTY_SHARE_SQL),
    (jobs.technician_hire_risk, fleet.TECHNICIAN_HIRE_RISK_SQL),
    (jobs.vehicle_service_history, timelines.VEHICLE_SERVICE_HISTORY_SQL),
    (jobs.claim_status_summary, fleet.CLAIM_STATUS_SUMMARY_SQL),
    (jobs.cross_dealer_service, timelines.CROSS_DEALER_SERVICE_SQL),
    (jobs.first_service_lag, timelines.FIRST_SERVICE_LAG_SQL),
    (jobs.parts_replaced_counts, fleet.PARTS_REPLACED_COUNTS_SQL),
    (jobs.warranty_cost_per_vehicle, fleet.WARRANTY_COST_PER_VEHICLE_SQL),
    (jobs.revenue_rollup, fleet.REVENUE_ROLLUP_SQL),
    (jobs.fault_code_trend, fleet.FAULT_CODE_TREND_SQL),
    (jobs.service_visits, timelines.SERVICE_VISITS_SQL),
    (jobs.sale_discount_by_model, fleet.SALE_DISCOUNT_BY_MODEL_SQL),
    (jobs.reliability_vs_warranty, fleet.RELIABILITY_VS_WARRANTY_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def _svc(spark, rows):
    return spark.createDataFrame(
        rows,
        "service_id bigint, chassis_number string, service_dealer_id string, service_date date, "
        "service_type string, service_amount decimal(10,2), fault_code string",
    )


def test_comeback_across_days_and_codes(spark):
    svc = _svc(spark, [
        (1, "C", "D", date(2020, 1, 1), "REPAIR", Decimal("1"), "p0420 "),
        (2, "C", "D", date(2020, 1, 20), "REPAIR", Decimal("1"), "P0420 / P0171"),
        (3, "C", "D", date(2020, 3, 1), "REPAIR", Decimal("1"), "P0171"),
        (4, "C", "D", date(2020, 3, 1), "REPAIR", Decimal("1"), "P0171"),
    ])
    got = sorted(rows_of(timelines.comebacks(svc)))
    assert got == [
        (2, "C", "P0420", date(2020, 1, 20), 1, date(2020, 1, 1), 19),
        (4, "C", "P0171", date(2020, 3, 1), 3, date(2020, 3, 1), 0),
    ]


def test_visits_chain_consecutive_days(spark):
    svc = _svc(spark, [
        (1, "C", "D", date(2020, 1, 1), "REPAIR", Decimal("10"), None),
        (2, "C", "D", date(2020, 1, 2), "REPAIR", None, None),
        (3, "C", "D", date(2020, 1, 3), "REPAIR", Decimal("5"), None),
        (4, "C", "D", date(2020, 1, 5), "REPAIR", Decimal("1"), None),
    ])
    got = sorted(rows_of(timelines.shop_visits(svc)))
    assert got == [
        ("C", "D", date(2020, 1, 1), date(2020, 1, 3), 3, Decimal("15")),
        ("C", "D", date(2020, 1, 5), date(2020, 1, 5), 1, Decimal("1")),
    ]


def test_rollup_without_rows_has_a_grand_total(spark):
    dealers, service = (read_table(spark, TINY, name) for name in ("dealers", "service"))
    assert rows_of(fleet.revenue_rollup(dealers, service.limit(0))) == [(3, None, None, None, None, 0)]
