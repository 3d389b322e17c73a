"""Approximate aggregates checked against exact answers within their stated error."""

from __future__ import annotations

from collections import Counter, defaultdict

from table_helpers import ODD, SMALL, duck
from servicebay.operators import sketches
from servicebay.sources.tables import read_table

import pytest


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, folder):
    got = sketches.amount_quantiles(read_table(spark, folder, "service")).collect()
    con = duck(folder)
    values = defaultdict(list)
    for t, a in con.execute(
        "SELECT service_type, service_amount FROM service WHERE service_type IN ('WARRANTY','MAINTENANCE','REPAIR') "
        "AND service_amount IS NOT NULL"
    ).fetchall():
        values[t].append(a)
    assert len(got) == 3 * len(values)
    for r in got:
        vals = values[r.service_type]
        n = len(vals)
        assert r.group_rows == n and r.amount in vals
        assert sum(v <= r.amount for v in vals) >= (r.q - 0.01) * n
        assert sum(v < r.amount for v in vals) <= (r.q + 0.01) * n


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_distinct_vehicles_error(spark, folder):
    got = {r.service_dealer_id: r for r in sketches.distinct_vehicles_per_dealer(read_table(spark, folder, "service")).collect()}
    exact = duck(folder).execute(
        "SELECT service_dealer_id, COUNT(DISTINCT chassis_number), COUNT(*) FROM service "
        "WHERE service_dealer_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for dealer, distinct, rows in exact:
        r = got[dealer]
        assert r.service_rows == rows
        assert abs(r.vehicles_est - distinct) <= max(0.05 * distinct, 2)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    got = sketches.fault_code_heavy_hitters(read_table(spark, folder, "service")).collect()
    rows = duck(folder).execute(
        "SELECT date_trunc('month', service_date) AS m, c FROM (SELECT service_date, "
        "unnest(list_distinct(regexp_extract_all(upper(fault_code), '[A-Z][0-9A-F]{4}'))) AS c FROM service "
        "WHERE service_date IS NOT NULL AND fault_code IS NOT NULL)"
    ).fetchall()
    per_month = defaultdict(Counter)
    for m, c in rows:
        per_month[m.date() if hasattr(m, "date") else m][c] += 1
    listed = defaultdict(dict)
    for r in got:
        listed[r.month][r.fault_code] = r.est_count
    assert set(listed) == set(per_month)
    for m, counts in per_month.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c10 = ranked[9] if len(ranked) >= 10 else 0
        assert len(listed[m]) <= 10
        for code, c in counts.items():
            if c > c10 + 0.002 * n:
                assert code in listed[m]
        for code, est in listed[m].items():
            assert counts[code] >= c10 - 0.002 * n
            assert abs(est - counts[code]) <= 0.002 * n
