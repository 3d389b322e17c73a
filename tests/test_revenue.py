"""Warranty report and dealer revenue jobs against their SQL statements and hand-computed cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_helpers import ODD, SMALL, TINY, assert_matches_sql, rows_of
from servicebay.operators import revenue
from servicebay.plans import warranty

CASES = [
    (warranty.warranty_top10, revenue.DEALER_WARRANTY_TOP10_SQL),
    (warranty.revenue_mix, revenue.DEALER_REVENUE_MIX_SQL),
    (warranty.risk_flags, revenue.DEALER_RISK_FLAG_SQL),
    (warranty.sales_by_dealer, revenue.SALES_BY_DEALER_SQL),
    (warranty.service_by_dealer, revenue.SERVICE_BY_DEALER_SQL),
    (warranty.warranty_share_by_region, revenue.WARRANTY_SHARE_BY_REGION_SQL),
    (warranty.rank_in_region, revenue.DEALER_RANK_IN_REGION_SQL),
    (warranty.outlier_scores, revenue.DEALER_OUTLIER_SCORE_SQL),
    (warranty.warranty_monthly, revenue.DEALER_WARRANTY_MONTHLY_SQL),
    (warranty.suspicious_dealer_technicians, revenue.SUSPICIOUS_DEALER_TECHNICIANS_SQL),
    (warranty.flag_history, revenue.DEALER_FLAG_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def _hand_tables(spark):
    dealers = spark.createDataFrame(
        [(f"D{i}", f"Dealer {i}", "North") for i in range(1, 8)], "dealer_id string, dealer_name string, region string"
    )
    sales_rows = [
        ("D1", "400.00"), ("D1", "500.00"), ("D2", "940.05"), ("D3", "940.06"),
        ("D4", "500.00"), ("D7", "100.00"), ("D9", "10.00"),
    ]
    sales = spark.createDataFrame(
        [("CH1", d, date(2020, 1, 1), Decimal(p)) for d, p in sales_rows],
        "chassis_number string, sales_dealer_id string, sale_date date, sale_price decimal(10,2)",
    )
    svc_rows = [
        ("D1", "WARRANTY", "30.00"), ("D1", "WARRANTY", "50.00"), ("D1", "MAINTENANCE", "10.00"),
        ("D1", "REPAIR", "10.00"), ("D2", "WARRANTY", "59.95"), ("D3", "WARRANTY", "59.94"),
        ("D5", "WARRANTY", "25.00"), ("D7", "RECALL", "50.00"), ("D7", "warranty", "10.00"),
        ("D7", "WARRANTY", None),
    ]
    service = spark.createDataFrame(
        [(i, "CH1", d, t, Decimal(a) if a else None) for i, (d, t, a) in enumerate(svc_rows)],
        "service_id bigint, chassis_number string, service_dealer_id string, service_type string, "
        "service_amount decimal(10,2)",
    )
    return dealers, sales, service


def test_hand_computed_report(spark):
    dealers, sales, service = _hand_tables(spark)
    out = revenue.warranty_report(dealers, sales, service)
    got = [(r.dealer_id, r.total_revenue, r.warranty_pct, r.risk_flag, r.rank) for r in out.collect()]
    assert got == [
        ("D5", Decimal("25.00"), Decimal("100.00"), revenue.SUSPICIOUS, 1),
        ("D1", Decimal("1000.00"), Decimal("8.00"), revenue.SUSPICIOUS, 2),
        ("D2", Decimal("1000.00"), Decimal("6.00"), revenue.SUSPICIOUS, 3),
        ("D3", Decimal("1000.00"), Decimal("5.99"), revenue.NORMAL, 4),
        ("D4", Decimal("500.00"), Decimal("0.00"), revenue.NORMAL, 5),
        ("D7", Decimal("100.00"), Decimal("0.00"), revenue.NORMAL, 6),
    ]


def test_report_schema_and_plan(spark):
    out = warranty.warranty_top10(spark, TINY)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "string", "string", "string", "decimal(20,2)", "decimal(20,2)", "decimal(20,2)",
        "decimal(20,2)", "decimal(20,2)", "decimal(10,2)", "string",
    ]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only the three columns the report needs are read from the service table.
    assert "ReadSchema: struct<service_dealer_id:string,service_type:string,service_amount:decimal(10,2)>" in plan
    assert len(rows_of(out)) == 10


def test_rounding_is_exact(spark):
    from servicebay.functions.exact import rounded_percent

    df = spark.createDataFrame(
        [(Decimal("59.95"), Decimal("1000.00")), (Decimal("1.00"), Decimal("3.00")),
         (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00"))],
        "n decimal(20,2), d decimal(20,2)",
    )
    got = [r[0] for r in df.select(rounded_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("6.00"), Decimal("33.33"), Decimal("-12.50"), None]


def test_flag_history_runs_to_the_last_dated_fact(spark):
    day = date
    dealers = spark.createDataFrame([("D1",)], "dealer_id string")
    sales = spark.createDataFrame([("D1", day(2024, 1, 5), Decimal(10)), ("NOBODY", day(2024, 3, 5), Decimal(10))], "sales_dealer_id string, sale_date date, sale_price decimal(10,2)")
    service = spark.createDataFrame([("D1", day(2024, 4, 2), "RECALL", Decimal(1))], "service_dealer_id string, service_date date, service_type string, service_amount decimal(10,2)")
    for facts, months in ((service, 4), (service.limit(0), 3)):
        assert revenue.flag_history(dealers, sales, facts).count() == months


def test_claim_denial_rate_counts_each_claim_once(spark):
    dealers = spark.createDataFrame([("D1",)], "dealer_id string")
    sales = spark.createDataFrame([], "sales_dealer_id string, sale_date date, sale_price decimal(10,2)")
    may, june = date(2024, 5, 9), date(2024, 6, 1)
    rows = [(1, "D1", may, "PAID"), (1, "D1", may, " denied\t"), (2, "D1", may, None), (3, "D1", may, "PAID"), (3, "D1", may, "PAID")]
    rows += [(4, "D1", june, "DENIED"), (5, "D2", may, "DENIED"), (6, "D1", None, "DENIED")]
    service = spark.createDataFrame(
        [(i, d, day, "WARRANTY", status, Decimal(5)) for i, d, day, status in rows] + [(7, "D1", may, "REPAIR", "DENIED", Decimal(5))],
        "service_id long, service_dealer_id string, service_date date, service_type string, claim_status string, service_amount decimal(10,2)",
    )
    got = sorted(tuple(r)[:5] for r in revenue.claim_denial_rate(dealers, sales, service).collect())
    assert got == [("D1", date(2024, 5, 1), 3, 1, Decimal("33.33")), ("D1", date(2024, 6, 1), 1, 1, Decimal("100.00"))]
