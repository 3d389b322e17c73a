"""The cost forecast and the fault-code model against simple rules on data held out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicebay.operators import fault_model, forecast
from servicebay.plans import fleet
from servicebay.sources.tables import read_table
from table_helpers import ODD, SMALL


def test_forecast_beats_repeating_last_year(spark):
    rows = fleet.warranty_cost_forecast(spark, SMALL).collect()
    assert len(rows) == 5 * 5 * 3 and {r.month.isoformat() for r in rows} == {"2026-01-01", "2026-02-01", "2026-03-01"}
    assert sum(r.recent_error for r in rows) < 0.9 * sum(r.last_year_error for r in rows)


def test_a_clear_season_is_found():
    year = np.array([10, 10, 10, 10, 10, 90, 90, 10, 10, 10, 10, 10.0])
    summer = forecast.predict(np.tile(year, 7)[:-7], 3)
    assert min(summer[:2]) > 2 * summer[2]
    assert forecast.predict(np.full(5, 7.0)) == pytest.approx([7, 7, 7])


def test_months_without_work_count_as_zero(spark):
    costs = spark.createDataFrame([("A", "N", "2024-01-01", 10.0), ("B", "N", "2024-04-01", 8.0)], "model string, region string, month string, cost double")
    found = forecast.forecast_costs(costs.withColumn("month", F.to_date("month"))).collect()
    assert len(found) == 6 and all(r.recent_error is None for r in found)
    assert all(r.forecast < 5 for r in found if r.model == "A") and all(r.forecast > 4 for r in found if r.model == "B")
    assert forecast.forecast_costs(costs.withColumn("month", F.to_date("month")).limit(0)).count() == 0


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_fault_codes_of_events_held_out(spark, folder):
    service = read_table(spark, folder, "service")
    found = fault_model.predict_fault_codes(service).cache()
    assert found.select("service_id").distinct().count() == found.count()
    coded = service.groupBy("service_id").agg(F.max(F.upper("fault_code").rlike("[A-Z][0-9A-F]{4}")).alias("coded")).filter("coded")
    assert found.filter("fault_code is null").join(coded, "service_id").isEmpty()
    assert found.filter("fault_code is null").count() == service.select("service_id").distinct().count() - coded.count()
    score = fault_model.accuracy(found).first()
    assert score.events > 0 and score.accuracy > (2 * score.most_frequent if folder == SMALL else score.most_frequent)


def test_nothing_to_learn_from(spark):
    assert fault_model.predict_fault_codes(read_table(spark, ODD, "service").withColumn("fault_code", F.lit(None).cast("string"))).count() == 0
