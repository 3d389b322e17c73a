"""Fleet-statistics and service-timeline jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.operators import fault_model, fleet, forecast, mining, revenue, sketches, survival, timelines
from servicebay.sources.tables import read_table, read_tables


def fault_code_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Events and vehicles per (model, fault code)."""
    t = read_tables(spark, root, "service", "vehicles")
    return fleet.fault_code_by_model(t["service"], t["vehicles"])


def repeat_repair(spark: SparkSession, root: str) -> DataFrame:
    """Same fault code on the same vehicle again within 30 days."""
    return timelines.comebacks(read_table(spark, root, "service"))


def technician_comeback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per technician, how many repairs came back with the same fault within 30 days."""
    return timelines.comeback_rates(read_table(spark, root, "technicians"), read_table(spark, root, "service"))


def technician_warranty_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of warranty work per technician."""
    t = read_tables(spark, root, "service", "technicians")
    return fleet.technician_warranty_share(t["service"], t["technicians"])


def technician_hire_risk(spark: SparkSession, root: str) -> DataFrame:
    """Recent and low-rated technicians per flagged or normal dealer."""
    t = read_tables(spark, root, "dealers", "vehicle_sales", "service", "technicians")
    flags = revenue.risk_flags(t["dealers"], t["vehicle_sales"], t["service"])
    return fleet.technician_hire_risk(flags, t["technicians"])


def vehicle_service_history(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's service timeline with visit number and running cost."""
    return timelines.service_history(read_table(spark, root, "service"))


def claim_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Warranty claims per dealer and claim status."""
    return fleet.claim_status_summary(read_table(spark, root, "service"))


def cross_dealer_service(spark: SparkSession, root: str) -> DataFrame:
    """Service retention of selling dealers."""
    t = read_tables(spark, root, "vehicle_sales", "service")
    return timelines.service_retention(t["vehicle_sales"], t["service"])


def first_service_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from first sale to first service, per model."""
    t = read_tables(spark, root, "vehicles", "vehicle_sales", "service")
    return timelines.first_service_lag(t["vehicles"], t["vehicle_sales"], t["service"])


def parts_replaced_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and vehicles per replaced part."""
    return fleet.parts_replaced_counts(read_table(spark, root, "service"))


def warranty_cost_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Warranty cost per vehicle by model and model year."""
    t = read_tables(spark, root, "vehicles", "service")
    return fleet.warranty_cost_per_vehicle(t["vehicles"], t["service"])


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Service revenue by region, month and type with subtotals."""
    t = read_tables(spark, root, "dealers", "service")
    return fleet.revenue_rollup(t["dealers"], t["service"])


def fault_code_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fault-code events with a trailing six-month average."""
    return fleet.fault_code_trend(read_table(spark, root, "service"))


def service_visits(spark: SparkSession, root: str) -> DataFrame:
    """Service lines grouped into shop visits."""
    return timelines.shop_visits(read_table(spark, root, "service"))


def sale_discount_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Discount off list price per model."""
    t = read_tables(spark, root, "vehicles", "vehicle_sales")
    return fleet.sale_discount_by_model(t["vehicles"], t["vehicle_sales"])


def reliability_vs_warranty(spark: SparkSession, root: str) -> DataFrame:
    """Warranty rows and cost per vehicle by reliability rating."""
    t = read_tables(spark, root, "vehicles", "service")
    return fleet.reliability_vs_warranty(t["vehicles"], t["service"])


def service_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of service amounts per type."""
    return sketches.amount_quantiles(read_table(spark, root, "service"))


def distinct_vehicles_per_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles serviced per dealer."""
    return sketches.distinct_vehicles_per_dealer(read_table(spark, root, "service"))


def fault_code_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent fault codes per month."""
    return sketches.fault_code_heavy_hitters(read_table(spark, root, "service"))


def parts_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Part sets often replaced together."""
    return mining.frequent_itemsets(read_table(spark, root, "service"))


def parts_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules 'when these parts are replaced, this part is too'."""
    return mining.association_rules(read_table(spark, root, "service"))


def part_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long each part lasts per truck model, trucks on their first part included."""
    tables = read_tables(spark, root, "vehicles", "vehicle_sales", "service")
    return survival.part_survival(*tables.values())


def warranty_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next quarter's monthly warranty cost per model and region, with the error of the last quarter's forecast."""
    tables = read_tables(spark, root, "service", "vehicles", "dealers")
    return forecast.forecast_costs(forecast.monthly_costs(*tables.values()))


def fault_code_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fault codes of service events that lack one, and of known ones held out of training."""
    return fault_model.predict_fault_codes(read_table(spark, root, "service"))
