"""Fleet statistics over service, vehicle, sales and technician tables.

Every job here reduces the large fact table first (per chassis, per code,
per dealer-month ...) and joins the reduced rows to the dimensions, so the
join inputs are aggregates rather than raw events.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.functions.exact import rounded_percent, rounded_quotient, rounded_quotient_sql
from servicebay.functions.text import fault_codes, month_start, part_names
from servicebay.operators.revenue import FLAGS_CTE, REPORTED_SERVICE_TYPES
from servicebay.session import materialize

MONEY = DecimalType(20, 2)
# Technicians hired on or after this day count as recent hires.
RECENT_HIRE_FROM = datetime.date(2023, 1, 1)
# Performance ratings that count as low.
LOW_RATINGS = (1, 2)
# Months averaged by the trailing fault-code trend.
TRAILING_MONTHS = 6


def _is_warranty() -> F.Column:
    return F.col("service_type") == "WARRANTY"


def fault_code_by_model(service: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Events and distinct vehicles per (truck model, fault code)."""
    codes = (
        service.filter(F.col("fault_code").isNotNull())
        .select("service_id", "chassis_number", F.explode(fault_codes(F.col("fault_code"))).alias("fault_code"))
        .distinct()
    )
    with_model = codes.join(vehicles.select("chassis_number", "model"), "chassis_number", "left")
    return with_model.groupBy("model", "fault_code").agg(
        F.count_distinct("service_id").alias("events"),
        F.count_distinct("chassis_number").alias("vehicles"),
    )


def technician_warranty_share(service: DataFrame, technicians: DataFrame) -> DataFrame:
    """Rows, warranty rows and warranty amount per booked technician id."""
    booked = (
        service.filter(F.col("technician_id").isNotNull())
        .groupBy("technician_id")
        .agg(
            F.count(F.lit(1)).alias("service_rows"),
            F.count(F.when(_is_warranty(), 1)).alias("warranty_rows"),
            F.coalesce(F.sum(F.when(_is_warranty(), F.col("service_amount"))), F.lit(0)).cast(MONEY).alias(
                "warranty_amount"
            ),
        )
    )
    named = booked.join(
        technicians.select("technician_id", "technician_name", "current_dealer_id"), "technician_id", "left"
    )
    return named.select(
        "technician_id",
        "technician_name",
        "current_dealer_id",
        "service_rows",
        "warranty_rows",
        "warranty_amount",
        rounded_percent("warranty_rows", "service_rows", precision=5).alias("warranty_row_pct"),
    )


def technician_hire_risk(flags: DataFrame, technicians: DataFrame) -> DataFrame:
    """Recent hires and low-rated technicians per flagged or normal dealer."""
    recent = F.col("hire_date") >= F.lit(RECENT_HIRE_FROM)
    low = F.col("performance_rating").isin(*LOW_RATINGS)
    staff = technicians.groupBy(F.col("current_dealer_id").alias("dealer_id")).agg(
        F.count(F.lit(1)).alias("technicians"),
        F.count(F.when(recent, 1)).alias("recent_hires"),
        F.count(F.when(low, 1)).alias("low_rated"),
        F.count(F.when(recent & low, 1)).alias("recent_low_rated"),
    )
    joined = flags.select("dealer_id", "risk_flag", "warranty_pct").join(staff, "dealer_id", "left")
    counts = ["technicians", "recent_hires", "low_rated", "recent_low_rated"]
    return joined.select(
        "dealer_id", "risk_flag", "warranty_pct", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]
    )


def claim_status_summary(service: DataFrame) -> DataFrame:
    """Warranty claims and amounts per servicing dealer and normalised claim status."""
    claims = service.filter(_is_warranty()).select(
        "service_dealer_id",
        "service_id",
        F.upper(F.btrim(F.col("claim_status"), F.lit(" \t\r\n"))).alias("claim_status"),
        "service_amount",
    )
    distinct_claims = claims.distinct()
    return distinct_claims.groupBy("service_dealer_id", "claim_status").agg(
        F.count_distinct("service_id").alias("claims"),
        F.sum("service_amount").cast(MONEY).alias("claimed_amount"),
    )


def parts_replaced_counts(service: DataFrame) -> DataFrame:
    """Service events and distinct vehicles per replaced part."""
    parts = (
        service.filter(F.col("parts_replaced").isNotNull())
        .select("service_id", "chassis_number", F.explode(part_names(F.col("parts_replaced"))).alias("part"))
        .distinct()
    )
    return parts.groupBy("part").agg(
        F.count_distinct("service_id").alias("events"),
        F.count_distinct("chassis_number").alias("vehicles"),
    )


def _warranty_by_chassis(service: DataFrame) -> DataFrame:
    return (
        service.filter(_is_warranty() & F.col("chassis_number").isNotNull())
        .groupBy("chassis_number")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("service_amount").alias("_amount"))
    )


def warranty_cost_per_vehicle(vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """Warranty cost per vehicle for each (model, model year)."""
    joined = vehicles.select("chassis_number", "model", "year").join(
        _warranty_by_chassis(service), "chassis_number", "left"
    )
    grouped = joined.groupBy("model", "year").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("warranty_amount"),
    )
    return grouped.withColumn("cost_per_vehicle", rounded_quotient("warranty_amount", "vehicles"))


def reliability_vs_warranty(vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """Warranty rows and cost per vehicle for each reliability rating."""
    joined = vehicles.select("chassis_number", "reliability_rating").join(
        _warranty_by_chassis(service), "chassis_number", "left"
    )
    grouped = joined.groupBy("reliability_rating").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("warranty_rows"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY).alias("warranty_amount"),
    )
    return grouped.select(
        "reliability_rating",
        "vehicles",
        "warranty_rows",
        "warranty_amount",
        (F.col("warranty_rows") / F.col("vehicles")).cast("double").alias("rows_per_vehicle"),
        rounded_quotient("warranty_amount", "vehicles").alias("amount_per_vehicle"),
    )


def revenue_rollup(dealers: DataFrame, service: DataFrame) -> DataFrame:
    """Service revenue by region, month and type with region-month, region and grand subtotals.

    Service rows are first reduced to (dealer, month, type); only those
    rows meet the dealer table before the rollup.
    """
    facts = service.filter(
        F.col("service_type").isin(*REPORTED_SERVICE_TYPES)
        & F.col("service_date").isNotNull()
        & F.col("service_dealer_id").isNotNull()
    )
    reduced = facts.groupBy(
        F.col("service_dealer_id").alias("dealer_id"), month_start(F.col("service_date")).alias("month"), "service_type"
    ).agg(F.sum("service_amount").alias("_amount"), F.count(F.lit(1)).alias("_rows"))
    located = reduced.join(dealers.select("dealer_id", "region"), "dealer_id")
    sums = [F.sum("_amount").cast(MONEY).alias("amount"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("service_rows")]
    level = F.grouping("region") + F.grouping("month") + F.grouping("service_type")
    rolled = located.rollup("region", "month", "service_type").agg(*sums, level.alias("level"))
    # Without rows a rollup has no grand total, but an aggregation without keys has.
    total = located.agg(*sums, F.lit(3).alias("level"))
    rolled = rolled.filter("level < 3").unionByName(total, allowMissingColumns=True)
    return rolled.select(
        F.col("level").cast("int").alias("level"), "region", "month", "service_type", "amount", "service_rows"
    )


def fault_code_trend(service: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Monthly events per fault code over the whole dated range, with a trailing average.

    Each code gets every month of the range through a per-code ``sequence``;
    window partitions hold one code's months.
    """
    # One pass over service: events per (code, month), plus a NULL-code row per
    # month for dated events without a code, which only serve the date range.
    # Uncoded service ids are not counted, so the NULL group stays one row per month.
    code = F.explode_outer(fault_codes(F.col("fault_code"))).alias("fault_code")
    monthly = materialize(
        service.filter(F.col("service_date").isNotNull())
        .select("service_id", month_start(F.col("service_date")).alias("month"), code)
        .groupBy("fault_code", "month")
        .agg(F.count_distinct(F.when(F.col("fault_code").isNotNull(), F.col("service_id"))).alias("events"))
    )
    bounds = monthly.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    coded = monthly.filter(F.col("fault_code").isNotNull())
    codes = coded.select("fault_code").distinct()
    # One-row bounds table; the join adds two columns to each code.
    grid = codes.crossJoin(F.broadcast(bounds)).select(
        "fault_code", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")
    )
    dense = grid.join(coded, ["fault_code", "month"], "left").select(
        "fault_code", "month", F.coalesce(F.col("events"), F.lit(0)).alias("events")
    )
    trailing = Window.partitionBy("fault_code").orderBy("month").rowsBetween(-months, -1)
    return dense.withColumn("trailing_avg", F.avg("events").over(trailing).cast("double"))


def sale_discount_by_model(vehicles: DataFrame, sales: DataFrame) -> DataFrame:
    """Average, minimum and maximum discount off list price per model."""
    joined = (
        sales.filter(F.col("sale_price") > 0)
        .select("chassis_number", "sale_price")
        .join(vehicles.filter(F.col("msrp") > 0).select("chassis_number", "model", "msrp"), "chassis_number")
    )
    discount = (F.col("msrp") - F.col("sale_price")).cast("double") * 100.0 / F.col("msrp").cast("double")
    return joined.withColumn("_d", discount).groupBy("model").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("_d").alias("avg_discount_pct"),
        F.min("_d").alias("min_discount_pct"),
        F.max("_d").alias("max_discount_pct"),
        F.count(F.when(F.col("sale_price") > F.col("msrp"), 1)).alias("above_list"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_CODE_LIST = "list_distinct(regexp_extract_all(upper(fault_code), '[A-Z][0-9A-F]{4}'))"

FAULT_CODE_BY_MODEL_SQL = f"""
WITH c AS (
  SELECT DISTINCT service_id, chassis_number, unnest({_CODE_LIST}) AS fault_code
  FROM service WHERE fault_code IS NOT NULL
)
SELECT v.model, c.fault_code, COUNT(DISTINCT c.service_id) AS events,
       COUNT(DISTINCT c.chassis_number) AS vehicles
FROM c LEFT JOIN vehicles v ON v.chassis_number = c.chassis_number
GROUP BY v.model, c.fault_code"""

TECHNICIAN_WARRANTY_SHARE_SQL = """
WITH b AS (
  SELECT technician_id, COUNT(*) AS service_rows,
         COUNT(*) FILTER (WHERE service_type = 'WARRANTY') AS warranty_rows,
         CAST(COALESCE(SUM(service_amount) FILTER (WHERE service_type = 'WARRANTY'), 0) AS DECIMAL(20,2))
           AS warranty_amount
  FROM service WHERE technician_id IS NOT NULL GROUP BY 1
)
SELECT b.technician_id, t.technician_name, t.current_dealer_id, b.service_rows, b.warranty_rows,
       b.warranty_amount,
       TRY_CAST(CAST((b.warranty_rows * 20000 + b.service_rows) // (2 * b.service_rows) AS DECIMAL(38,0))
                * CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(5,2)) AS warranty_row_pct
FROM b LEFT JOIN technicians t ON t.technician_id = b.technician_id"""

CLAIM_STATUS_SUMMARY_SQL = """
WITH c AS (
  SELECT DISTINCT service_dealer_id, service_id,
         upper(trim(claim_status, ' ' || chr(9) || chr(13) || chr(10))) AS claim_status, service_amount
  FROM service WHERE service_type = 'WARRANTY'
)
SELECT service_dealer_id, claim_status, COUNT(DISTINCT service_id) AS claims,
       CAST(SUM(service_amount) AS DECIMAL(20,2)) AS claimed_amount
FROM c GROUP BY 1, 2"""

PARTS_REPLACED_COUNTS_SQL = """
WITH p AS (
  SELECT DISTINCT service_id, chassis_number, trim(x) AS part
  FROM (SELECT service_id, chassis_number, unnest(regexp_split_to_array(parts_replaced, '[,;]')) AS x
        FROM service WHERE parts_replaced IS NOT NULL)
  WHERE length(trim(x)) > 0
)
SELECT part, COUNT(DISTINCT service_id) AS events, COUNT(DISTINCT chassis_number) AS vehicles
FROM p GROUP BY part"""

_WARRANTY_BY_CHASSIS = """
w AS (
  SELECT chassis_number, COUNT(*) AS n, SUM(service_amount) AS amt FROM service
  WHERE service_type = 'WARRANTY' AND chassis_number IS NOT NULL GROUP BY 1
)"""

WARRANTY_COST_PER_VEHICLE_SQL = """WITH {w},
g AS (
  SELECT v.model, v.year, COUNT(*) AS vehicles, CAST(COALESCE(SUM(w.amt), 0) AS DECIMAL(20,2)) AS warranty_amount
  FROM vehicles v LEFT JOIN w ON w.chassis_number = v.chassis_number GROUP BY v.model, v.year
)
SELECT *, {q} AS cost_per_vehicle FROM g""".format(
    w=_WARRANTY_BY_CHASSIS,
    q=rounded_quotient_sql("warranty_amount", "vehicles"),
)

RELIABILITY_VS_WARRANTY_SQL = """WITH {w},
g AS (
  SELECT v.reliability_rating, COUNT(*) AS vehicles, COALESCE(SUM(w.n), 0) AS warranty_rows,
         CAST(COALESCE(SUM(w.amt), 0) AS DECIMAL(20,2)) AS warranty_amount
  FROM vehicles v LEFT JOIN w ON w.chassis_number = v.chassis_number GROUP BY v.reliability_rating
)
SELECT reliability_rating, vehicles, CAST(warranty_rows AS BIGINT) AS warranty_rows, warranty_amount,
       CAST(warranty_rows AS DOUBLE) / vehicles AS rows_per_vehicle, {q} AS amount_per_vehicle FROM g""".format(
    w=_WARRANTY_BY_CHASSIS,
    q=rounded_quotient_sql("warranty_amount", "vehicles"),
)

REVENUE_ROLLUP_SQL = """
WITH f AS (
  SELECT d.region, CAST(date_trunc('month', s.service_date) AS DATE) AS month, s.service_type, s.service_amount
  FROM service s JOIN dealers d ON d.dealer_id = s.service_dealer_id
  WHERE s.service_type IN ('WARRANTY', 'MAINTENANCE', 'REPAIR') AND s.service_date IS NOT NULL
)
SELECT CAST(GROUPING(region) + GROUPING(month) + GROUPING(service_type) AS INTEGER) AS level,
       region, month, service_type, CAST(SUM(service_amount) AS DECIMAL(20,2)) AS amount,
       COUNT(*) AS service_rows
FROM f GROUP BY ROLLUP (region, month, service_type)"""

FAULT_CODE_TREND_SQL = f"""
WITH d AS (SELECT * FROM service WHERE service_date IS NOT NULL),
b AS (SELECT CAST(date_trunc('month', MIN(service_date)) AS DATE) AS f,
             CAST(date_trunc('month', MAX(service_date)) AS DATE) AS l FROM d),
c AS (
  SELECT fault_code, month, COUNT(DISTINCT service_id) AS events FROM (
    SELECT service_id, CAST(date_trunc('month', service_date) AS DATE) AS month,
           unnest({_CODE_LIST}) AS fault_code
    FROM d WHERE fault_code IS NOT NULL) GROUP BY 1, 2
),
g AS (
  SELECT k.fault_code, CAST(m.month AS DATE) AS month
  FROM (SELECT DISTINCT fault_code FROM c) k, b, generate_series(b.f, b.l, INTERVAL 1 MONTH) AS m(month)
),
x AS (
  SELECT g.fault_code, g.month, COALESCE(c.events, 0) AS events
  FROM g LEFT JOIN c ON c.fault_code = g.fault_code AND c.month = g.month
)
SELECT fault_code, month, events,
       AVG(events) OVER (PARTITION BY fault_code ORDER BY month ROWS BETWEEN {TRAILING_MONTHS} PRECEDING AND 1 PRECEDING)
         AS trailing_avg
FROM x"""

SALE_DISCOUNT_BY_MODEL_SQL = """
WITH j AS (
  SELECT v.model, s.sale_price, v.msrp,
         CAST(v.msrp - s.sale_price AS DOUBLE) * 100.0 / CAST(v.msrp AS DOUBLE) AS d
  FROM vehicle_sales s JOIN vehicles v ON v.chassis_number = s.chassis_number
  WHERE s.sale_price > 0 AND v.msrp > 0
)
SELECT model, COUNT(*) AS sales, AVG(d) AS avg_discount_pct, MIN(d) AS min_discount_pct,
       MAX(d) AS max_discount_pct, COUNT(*) FILTER (WHERE sale_price > msrp) AS above_list
FROM j GROUP BY model"""

TECHNICIAN_HIRE_RISK_SQL = """WITH {flags},
staff AS (
  SELECT current_dealer_id AS dealer_id, COUNT(*) AS technicians,
         COUNT(*) FILTER (WHERE hire_date >= DATE '2023-01-01') AS recent_hires,
         COUNT(*) FILTER (WHERE performance_rating IN (1, 2)) AS low_rated,
         COUNT(*) FILTER (WHERE hire_date >= DATE '2023-01-01' AND performance_rating IN (1, 2)) AS recent_low_rated
  FROM technicians GROUP BY 1
)
SELECT f.dealer_id, f.risk_flag, f.warranty_pct, COALESCE(s.technicians, 0) AS technicians,
       COALESCE(s.recent_hires, 0) AS recent_hires, COALESCE(s.low_rated, 0) AS low_rated,
       COALESCE(s.recent_low_rated, 0) AS recent_low_rated
FROM flags f LEFT JOIN staff s ON s.dealer_id = f.dealer_id""".format(flags=FLAGS_CTE)
