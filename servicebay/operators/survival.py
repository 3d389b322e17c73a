"""How long parts last: Kaplan-Meier estimates over all trucks, those still on their first part included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicebay.functions.text import part_names
from servicebay.operators.timelines import first_sales
from servicebay.session import materialize


def _months(start: str, end: str) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def part_survival(vehicles: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """``model, part, age_months, at_risk, replaced, survival`` at each age with a first replacement.

    Trucks are watched from their first sale to the latest service date. A truck leaves the trucks at risk of a part when
    it is replaced, or at the end of its watch. Trucks that never had the part replaced are only counted per model and
    age: those at risk are all trucks watched that long, less those whose replacement came before.
    """
    end = service.agg(F.max("service_date").alias("end"))  # one row
    trucks = vehicles.select("chassis_number", "model").join(first_sales(sales), "chassis_number").crossJoin(F.broadcast(end))
    trucks = materialize(trucks.filter("first_sale <= end").withColumn("watched", _months("first_sale", "end")))
    listed = service.filter(F.col("service_date").isNotNull()).select(
        "chassis_number", "service_date", F.explode(part_names(F.col("parts_replaced"))).alias("part")
    )
    first = listed.join(trucks, "chassis_number").filter("service_date >= first_sale").groupBy(
        "chassis_number", "model", "part", "first_sale", "watched"
    ).agg(F.min("service_date").alias("replaced_on"))
    # A row per model, part and pair of ages, however many trucks there are.
    ages = materialize(first.groupBy("model", "part", _months("first_sale", "replaced_on").alias("age"), "watched").agg(F.count(F.lit(1)).alias("n")))
    # Replaced before an age but still watched then: replaced before it, less those whose watch also ended before.
    left = ages.select("model", "part", "age", F.col("n").alias("replaced"), F.lit(0).cast("long").alias("ended"))
    left = left.union(ages.select("model", "part", "watched", F.lit(0).cast("long"), "n"))
    left = left.groupBy("model", "part", "age").agg(F.sum("replaced").alias("replaced"), F.sum("ended").alias("ended"))
    by_age = Window.partitionBy("model", "part").orderBy("age")
    before = by_age.rowsBetween(Window.unboundedPreceding, -1)
    gone = F.coalesce(F.sum(F.col("replaced") - F.col("ended")).over(before), F.lit(0))
    left = left.withColumn("gone", gone).filter("replaced > 0")
    watched = trucks.groupBy("model", "watched").count()
    wanted = left.select("model", "age").distinct()
    trucks_at = wanted.join(watched, wanted["model"].eqNullSafe(watched["model"]) & (watched["watched"] >= wanted["age"])).groupBy(
        wanted["model"].alias("_model"), wanted["age"].alias("_age")
    ).agg(F.sum("count").alias("trucks"))
    at_risk = left.join(trucks_at, left["model"].eqNullSafe(trucks_at["_model"]) & (left["age"] == trucks_at["_age"]))
    at_risk = at_risk.withColumn("at_risk", F.col("trucks") - F.col("gone"))
    rates = F.collect_list(1 - F.col("replaced") / F.col("at_risk")).over(by_age)
    return at_risk.select(
        "model",
        "part",
        F.col("age").cast("int").alias("age_months"),
        "at_risk",
        "replaced",
        F.aggregate(rates, F.lit(1.0), lambda product, rate: product * rate).alias("survival"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_AGE = "((year({e}) - year(first_sale)) * 12 + month({e}) - month(first_sale))"

PART_SURVIVAL_SQL = f"""WITH last AS (SELECT MAX(service_date) AS ending FROM service),
sold AS (SELECT chassis_number, MIN(sale_date) AS first_sale FROM vehicle_sales WHERE sale_date IS NOT NULL GROUP BY 1),
trucks AS (SELECT v.chassis_number, v.model, first_sale, {_AGE.format(e="ending")} AS watched
  FROM vehicles v JOIN sold USING (chassis_number), last WHERE first_sale <= ending),
listed AS (SELECT chassis_number, service_date, trim(unnest(regexp_split_to_array(parts_replaced, '[,;]')), ' ') AS part FROM service),
firsts AS (SELECT t.chassis_number, t.model, part, {_AGE.format(e="MIN(service_date)")} AS age
  FROM listed JOIN trucks t USING (chassis_number) WHERE part != '' AND service_date >= first_sale GROUP BY t.chassis_number, t.model, part, first_sale),
parts AS (SELECT DISTINCT model, part FROM firsts),
times AS (SELECT p.model, p.part, COALESCE(f.age, t.watched) AS age, f.age IS NOT NULL AS gone
  FROM parts p JOIN trucks t ON t.model IS NOT DISTINCT FROM p.model
  LEFT JOIN firsts f ON f.chassis_number = t.chassis_number AND f.part = p.part),
counts AS (SELECT model, part, age, COUNT(*) AS leaving, COUNT(*) FILTER (WHERE gone) AS replaced FROM times GROUP BY 1, 2, 3),
risks AS (SELECT *, SUM(leaving) OVER (PARTITION BY model, part ORDER BY age DESC) AS at_risk FROM counts)
SELECT model, part, CAST(age AS INTEGER) AS age_months, CAST(at_risk AS BIGINT) AS at_risk, replaced,
  product(1 - replaced / at_risk) OVER (PARTITION BY model, part ORDER BY age) AS survival
FROM risks WHERE replaced > 0"""
