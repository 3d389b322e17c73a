"""Coverage of claims, the claim audit, checked loads and cleaned reports against SQL, brute force and hand cases."""

from __future__ import annotations

import re
from calendar import monthrange
from datetime import date
from decimal import Decimal

import pytest

from servicebay.operators import claims, cleaning, quarantine, survival
from servicebay.plans import fleet, quality, warranty
from servicebay.session import new_table_path
from servicebay.sources import versioned
from servicebay.sources.tables import read_table, read_tables
from table_helpers import ODD, SMALL, TINY, assert_matches_sql, rows_of

TERMS = "relative_path string, model_number string, part string, months int, miles int"


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (quality.service_load_quarantine, quarantine.SERVICE_VERDICTS_SQL),
        (warranty.warranty_risk_clean, cleaning.WARRANTY_RISK_CLEAN_SQL),
        (fleet.part_survival, survival.PART_SURVIVAL_SQL),
    ],
    ids=["service_load_quarantine", "warranty_risk_clean", "part_survival"],
)
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_terms_are_read_from_policies_only(spark):
    text = (
        "# Cover\nClaims for Fuel Injector are covered for 24 months or 100000 miles, whichever occurs first.\n"
        "Claims for hose are covered for 6 months.\nClaims for EGR valve are covered for 12 months or 5 miles, whichever occurs first."
    )
    rows = [("a", "WARRANTY_POLICY", "T4000", text), ("b", "SERVICE_GUIDE", None, text), ("c", "WARRANTY_POLICY", None, None)]
    raw = spark.createDataFrame(rows, "relative_path string, document_type string, model_number string, extracted_text string")
    assert sorted(rows_of(claims.coverage_terms(raw))) == [("a", "T4000", "egr valve", 12, 5), ("a", "T4000", "fuel injector", 24, 100000)]


def test_coverage_at_month_ends_and_for_models_without_policy(spark):
    terms = spark.createDataFrame([("p", None, "hose", 1, 100), ("q", "T4000", "pump", 12, 50), ("q", "T4000", "hose", 2, 10)], TERMS)
    vehicles = spark.createDataFrame([("A", "T4000"), ("B", "T2000"), ("C", None)], "chassis_number string, model string")
    sales = spark.createDataFrame([(c, date(2023, 1, 31)) for c in "ABCD"] + [("A", None), ("A", date(2024, 1, 1))], "chassis_number string, sale_date date")
    given = [
        (1, "A", date(2023, 2, 28), 100, "Hose; pump"),  # the last day and mile of the general term
        (2, "A", date(2023, 3, 1), 5, "hose"),  # only the model's own longer term covers it
        (3, "A", date(2023, 3, 1), 11, " HOSE ,hose,"),
        (4, "B", date(2023, 3, 1), 5, "hose, pump"),  # no policy names a pump of this model
        (5, "C", date(2023, 2, 1), 101, "hose"),
        (6, "D", date(2023, 3, 1), 1, "hose"),  # not in vehicles
        (7, "E", date(2023, 3, 1), 1, "hose"),  # never sold
    ]
    rows = [(i, c, "DEALER", d, m, p, "WARRANTY") for i, c, d, m, p in given] * 2 + [(8, "A", date(2024, 1, 1), 999, "hose", "hose", "REPAIR")]
    service = spark.createDataFrame(rows[:-1], "service_id long, chassis_number string, service_dealer_id string, service_date date, mileage int, parts_replaced string, service_type string")
    found = rows_of(claims.claims_outside_coverage(terms, vehicles, sales, service).select("service_id", "part"))
    assert sorted(found) == [(1, "pump"), (3, "hose"), (4, "hose"), (5, "hose"), (6, "hose")]


def test_terms_within_wider_ones_are_left_out(spark):
    ranges = [(m, 1000 * miles) for m in range(1, 61) for miles in range(1, 4)] + [(12, 9000), (72, 500), (72, 400)]
    given = [(f"p{k}", model, "hose", *r) for model in (None, "T4000") for k, r in enumerate(ranges)]
    given.append(("q", "T6000", "hose", 1, 1))
    found = rows_of(claims.widest_terms(spark.createDataFrame(given, TERMS)).select("model_number", "months", "miles"))
    kept = [(12, 9000), (60, 3000), (72, 500)]
    assert sorted(found, key=str) == sorted([(m, *r) for m in (None, "T4000") for r in kept] + [("T6000", 1, 1)], key=str)


def _plus_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


@pytest.mark.parametrize("folder", [TINY, ODD], ids=["sf0.001", "odd"])
def test_coverage_equals_trying_every_term(spark, folder):
    terms = [("p", None, "oxygen sensor", 12, 60000), ("p", None, "fuel pump", 3, 900000), ("q", "T4000", "oxygen sensor", 24, 20000), ("q", "T6000", "turbocharger", 6, 99999)]
    tables = read_tables(spark, folder, "vehicles", "vehicle_sales", "service")
    got = rows_of(claims.claims_outside_coverage(spark.createDataFrame(terms, TERMS), *tables.values()))
    models = {}
    for v in tables["vehicles"].collect():
        models.setdefault(v.chassis_number, v.model)
    sold: dict = {}
    for s in tables["vehicle_sales"].filter("sale_date is not null").collect():
        sold[s.chassis_number] = min(s.sale_date, sold.get(s.chassis_number, s.sale_date))
    want = set()
    for r in tables["service"].collect():
        if r.service_type != "WARRANTY" or r.chassis_number not in sold or r.service_date is None or r.mileage is None:
            continue
        first = sold[r.chassis_number]
        for part in {p.strip(" ").lower() for p in re.split("[,;]", r.parts_replaced or "")} - {""}:
            own = [t for t in terms if t[2] == part and t[1] in (None, models.get(r.chassis_number))]
            if own and not any(r.service_date <= _plus_months(first, t[3]) and r.mileage <= t[4] for t in own):
                want.add((r.service_id, r.chassis_number, r.service_dealer_id, r.service_date, r.mileage, part, first))
    assert len(got) == len(set(got)) and set(got) == want and want


def test_checked_load_loses_no_record_and_repeats(spark):
    service, base = read_table(spark, ODD, "service"), new_table_path(spark, "checked")
    seen = []
    for _ in range(2):
        verdicts = quality.service_load_quarantine(spark, ODD, base)
        loaded, held = (versioned.read_current(spark, base, n) for n in ("service", "service_quarantine"))
        assert loaded.columns == service.columns
        assert loaded.select("service_id").distinct().count() == loaded.count() == verdicts.filter("accepted").count()
        assert loaded.exceptAll(service).isEmpty() and held.drop("problems").exceptAll(service).isEmpty()
        assert service.join(loaded, "service_id", "left_anti").exceptAll(held.drop("problems")).isEmpty()
        assert held.filter("problems is null").isEmpty() and not held.isEmpty()
        seen.append((sorted(rows_of(loaded), key=repr), sorted(rows_of(held), key=repr)))
    assert seen[0] == seen[1]


def test_rows_that_differ_in_a_null_only_break_the_key(spark):
    schema = read_table(spark, TINY, "service").schema
    row = dict.fromkeys(schema.fieldNames()) | {"service_id": 1, "service_type": "X"}
    rows = [row, row | {"service_type": None, "fault_code": "X"}, row | {"service_id": 2}, row | {"service_id": 2}]
    parents = read_tables(spark, TINY, "vehicles", "dealers", "technicians")
    judged = quarantine.judge_records(spark.createDataFrame([tuple(r.values()) for r in rows], schema), parents)
    assert sorted(rows_of(judged)) == [(1, False, "KEY", 2), (2, True, None, 2)]


def test_claim_audit_lists_findings_in_order(spark):
    schema = "service_id long, service_dealer_id string, technician_id string, service_type string, service_amount decimal(10,2), claim_status string"
    rows = [(1, "D", "T", "WARRANTY", 5, "PAID"), (1, "D", "U", "WARRANTY", 7, " denied\t"), (2, None, "T", "WARRANTY", None, None), (3, "D", "T", "REPAIR", 1, None), (4, "D", None, "WARRANTY", 1, None)]
    found = {"COVERAGE": [1, 3], "COMEBACK": [1, 1, 2]}
    frames = {code: spark.createDataFrame([(i,) for i in ids], "service_id long") for code, ids in found.items()}
    mismatches = spark.createDataFrame([("U", "D")], "technician_id string, service_dealer_id string")
    flags = spark.createDataFrame([("D", "Normal")], "dealer_id string, risk_flag string")
    service = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows], schema)
    assert sorted(rows_of(claims.claim_audit(service, frames, mismatches, flags))) == [
        (1, "D", "COVERAGE,COMEBACK,TECHNICIAN", 7, True, "Normal"),
        (2, None, "COMEBACK", None, False, None),
    ]


def test_coverage_terms_are_not_shuffled_with_every_claim(spark):
    """The join that adds all terms of a part is the last one, so rows that carry them are filtered where they arise."""
    tables = read_tables(spark, TINY, "vehicles", "vehicle_sales", "service")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = claims.claims_outside_coverage(spark.createDataFrame([("p", None, "hose", 12, 60000)], TERMS), *tables.values())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert re.findall(r"Join \[(\w+)#", plan)[0] == "part"
