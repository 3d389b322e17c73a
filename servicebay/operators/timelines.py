"""Per-vehicle service timelines: visit numbers, comebacks, shop visits, first-service lag.

These jobs order a vehicle's events in time. A plain window partitioned by
chassis would put the whole history of the busiest truck into one task, so
each job splits the ordering in two levels:

1. one row per (vehicle, day) carries the day's count, sum or first/last
   event; a window over those rows holds at most one row per calendar day
   of the vehicle's history (the data's time span bounds it, not its size);
2. within one day, a second window orders that day's events only.

The two levels meet again through an equi-join on (vehicle, day), which
adaptive execution splits if one day is still very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.functions.exact import rounded_percent, rounded_percent_sql
from servicebay.functions.text import fault_codes

MONEY = DecimalType(20, 2)
# A repeat of the same fault code within this many days is a comeback.
COMEBACK_DAYS = 30
# Events at most this many days apart belong to the same shop visit.
VISIT_GAP_DAYS = 1


def service_history(service: DataFrame) -> DataFrame:
    """Each vehicle's events in order, with visit number and running service cost.

    Events are distinct (chassis, id, date, type, amount) with a chassis and
    a date; the order is date, then id, then type and amount (NULLs last).
    """
    keys = ["chassis_number", "service_id", "service_date", "service_type", "service_amount"]
    events = (
        service.filter(F.col("chassis_number").isNotNull() & F.col("service_date").isNotNull())
        .select(*keys)
        .distinct()
    )
    amount = F.coalesce(F.col("service_amount").cast(MONEY), F.lit(0).cast(MONEY))
    days = events.groupBy("chassis_number", "service_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_amt")
    )
    before = Window.partitionBy("chassis_number").orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "chassis_number",
        "service_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_amt").over(before), F.lit(0).cast(MONEY)).alias("_amt_before"),
    )
    within = Window.partitionBy("chassis_number", "service_date").orderBy(
        F.col("service_id").asc_nulls_last(),
        F.col("service_type").asc_nulls_last(),
        F.col("service_amount").asc_nulls_last(),
    )
    local = events.select(
        *keys,
        F.row_number().over(within).alias("_pos"),
        F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
    )
    joined = local.join(offsets, ["chassis_number", "service_date"])
    return joined.select(
        "chassis_number",
        "service_id",
        "service_date",
        "service_type",
        "service_amount",
        (F.col("_n_before") + F.col("_pos")).cast("int").alias("visit_number"),
        (F.col("_amt_before") + F.col("_run")).cast(MONEY).alias("cumulative_amount"),
    )


def coded_events(service: DataFrame) -> DataFrame:
    """Distinct (service_id, chassis_number, service_date, fault_code) with one row per code."""
    return (
        service.filter(
            F.col("chassis_number").isNotNull() & F.col("service_date").isNotNull() & F.col("fault_code").isNotNull()
        )
        .select("service_id", "chassis_number", "service_date", F.explode(fault_codes(F.col("fault_code"))).alias("fault_code"))
        .distinct()
    )


def comebacks(service: DataFrame, max_days: int = COMEBACK_DAYS) -> DataFrame:
    """The same fault code on the same vehicle again within ``max_days`` of the previous event.

    Per (chassis, code) events are ordered by date, then id. The previous
    event of a day's first event is the last event of the preceding day.
    """
    events = coded_events(service)
    group = ["chassis_number", "fault_code"]
    days = events.groupBy(*group, "service_date").agg(F.max("service_id").alias("_last_id"))
    by_day = Window.partitionBy(*group).orderBy("service_date")
    day_prev = days.select(
        *group,
        "service_date",
        F.lag("_last_id").over(by_day).alias("_prev_day_id"),
        F.lag("service_date").over(by_day).alias("_prev_day"),
    )
    within = Window.partitionBy(*group, "service_date").orderBy("service_id")
    local = events.select(*group, "service_date", "service_id", F.lag("service_id").over(within).alias("_prev_same"))
    joined = local.join(day_prev, [*group, "service_date"])
    prev_id = F.coalesce(F.col("_prev_same"), F.col("_prev_day_id"))
    prev_date = F.when(F.col("_prev_same").isNotNull(), F.col("service_date")).otherwise(F.col("_prev_day"))
    out = joined.select(
        "service_id",
        "chassis_number",
        "fault_code",
        "service_date",
        prev_id.alias("previous_service_id"),
        prev_date.alias("previous_date"),
        F.datediff("service_date", prev_date).alias("days_between"),
    )
    return out.filter(
        F.col("previous_service_id").isNotNull()
        & (F.col("previous_service_id") != F.col("service_id"))
        & F.col("days_between").between(0, max_days)
    )


def comeback_rates(technicians: DataFrame, service: DataFrame, max_days: int = COMEBACK_DAYS) -> DataFrame:
    """Per technician, the repairs booked and how many came back (see :func:`comebacks`).

    A repair is one fault code of an event. It counts for every technician on its
    service rows, also ids unknown to ``technicians``; a comeback counts for those of
    the earlier repair, whoever did the later one.
    """
    repair = ["service_id", "chassis_number", "service_date", "fault_code"]
    booked = (
        service.filter("technician_id is not null and chassis_number is not null and service_date is not null")
        .select("technician_id", *repair[:3], F.explode(fault_codes(F.col("fault_code"))).alias("fault_code"))
        .distinct()
    )
    returned = comebacks(service, max_days).select(
        F.col("previous_service_id").alias("service_id"),
        "chassis_number",
        F.col("previous_date").alias("service_date"),
        "fault_code",
        F.lit(1).alias("_returned"),
    )
    counts = booked.join(returned, repair, "left").groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("repairs"), F.count("_returned").alias("comebacks")
    )
    return counts.join(technicians.select("technician_id", "technician_name"), "technician_id", "left").select(
        "technician_id",
        "technician_name",
        "repairs",
        "comebacks",
        rounded_percent("comebacks", "repairs", precision=5).alias("comeback_pct"),
    )


def shop_visits(service: DataFrame, gap_days: int = VISIT_GAP_DAYS) -> DataFrame:
    """A truck's service lines grouped into visits: same dealer, days at most ``gap_days`` apart.

    Visit boundaries are found on the distinct service days of each
    (chassis, dealer); each day learns the start of its visit, and the
    events are then aggregated per visit.
    """
    group = ["chassis_number", "service_dealer_id"]
    events = (
        service.filter(
            F.col("chassis_number").isNotNull()
            & F.col("service_dealer_id").isNotNull()
            & F.col("service_date").isNotNull()
        )
        .select("service_id", *group, "service_date", "service_amount")
        .distinct()
    )
    days = events.select(*group, "service_date").distinct()
    ordered = Window.partitionBy(*group).orderBy("service_date")
    gap = F.datediff(F.col("service_date"), F.lag("service_date").over(ordered))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), F.col("service_date")))
    visit_of_day = starts.select(
        *group,
        "service_date",
        F.max("_start").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("visit_start"),
    )
    tagged = events.join(visit_of_day, [*group, "service_date"])
    return tagged.groupBy(*group, "visit_start").agg(
        F.max("service_date").alias("visit_end"),
        F.count_distinct("service_id").alias("events"),
        F.coalesce(F.sum("service_amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def first_sales(sales: DataFrame) -> DataFrame:
    """Earliest dated sale per chassis."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("chassis_number")
        .agg(F.min("sale_date").alias("first_sale"))
    )


def first_service_lag(vehicles: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """Days from first sale to first service on or after it, summarised per model.

    The median is exact: lags are whole days within the data's time span,
    so a per-model histogram of lags (bounded by the span) replaces a sort
    of every vehicle of a model.
    """
    days = (
        service.filter(F.col("service_date").isNotNull() & F.col("chassis_number").isNotNull())
        .select("chassis_number", "service_date")
        .distinct()
    )
    after = days.join(first_sales(sales), "chassis_number").filter(F.col("service_date") >= F.col("first_sale"))
    lags = after.groupBy("chassis_number", "first_sale").agg(
        F.datediff(F.min("service_date"), F.col("first_sale")).alias("lag")
    )
    per_vehicle = vehicles.select("chassis_number", "model").join(lags, "chassis_number")
    hist = per_vehicle.groupBy("model", "lag").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("model").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("model")
    cum = hist.select(
        "model",
        "lag",
        "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    middle = F.call_function("div", F.col("_n") + 1, F.lit(2))
    return cum.groupBy("model").agg(
        F.max("_n").alias("vehicles"),
        (F.sum(F.col("lag") * F.col("_c")) / F.max("_n")).cast("double").alias("avg_days"),
        F.min(F.when(F.col("_cum") >= middle, F.col("lag"))).cast("int").alias("median_days"),
        F.max("lag").cast("int").alias("max_days"),
    )


def service_retention(sales: DataFrame, service: DataFrame) -> DataFrame:
    """How much service on trucks a dealer sold first is done by that dealer."""
    sellers = (
        sales.filter(F.col("sale_date").isNotNull() & F.col("sales_dealer_id").isNotNull())
        .groupBy("chassis_number")
        .agg(F.min(F.struct("sale_date", "sales_dealer_id")).alias("_s"))
        .select("chassis_number", F.col("_s.sales_dealer_id").alias("seller_dealer_id"))
    )
    sold = sellers.groupBy("seller_dealer_id").agg(F.count(F.lit(1)).alias("vehicles_sold"))
    events = service.select("service_id", "chassis_number", "service_dealer_id").distinct()
    on_sold = events.join(sellers, "chassis_number")
    retained = on_sold.groupBy("seller_dealer_id").agg(
        F.count(F.lit(1)).alias("service_events"),
        F.count(F.when(F.col("service_dealer_id") == F.col("seller_dealer_id"), 1)).alias("retained_events"),
    )
    out = sold.join(retained, "seller_dealer_id", "left")
    events_n = F.coalesce(F.col("service_events"), F.lit(0))
    return out.select(
        "seller_dealer_id",
        "vehicles_sold",
        events_n.alias("service_events"),
        F.coalesce(F.col("retained_events"), F.lit(0)).alias("retained_events"),
        rounded_percent(F.col("retained_events"), F.col("service_events"), precision=5).alias("retention_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_CODES_CTE = """
coded AS (
  SELECT DISTINCT service_id, chassis_number, service_date,
         unnest(list_distinct(regexp_extract_all(upper(fault_code), '[A-Z][0-9A-F]{4}'))) AS fault_code
  FROM service
  WHERE chassis_number IS NOT NULL AND service_date IS NOT NULL AND fault_code IS NOT NULL
)"""

VEHICLE_SERVICE_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT chassis_number, service_id, service_date, service_type, service_amount FROM service
  WHERE chassis_number IS NOT NULL AND service_date IS NOT NULL
)
SELECT chassis_number, service_id, service_date, service_type, service_amount,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS visit_number,
       CAST(SUM(COALESCE(service_amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS cumulative_amount
FROM e
WINDOW w AS (PARTITION BY chassis_number ORDER BY service_date, service_id NULLS LAST,
             service_type NULLS LAST, service_amount NULLS LAST)"""

REPEAT_REPAIR_SQL = f"""WITH {_CODES_CTE},
p AS (
  SELECT *, LAG(service_id) OVER w AS previous_service_id, LAG(service_date) OVER w AS previous_date
  FROM coded WINDOW w AS (PARTITION BY chassis_number, fault_code ORDER BY service_date, service_id)
)
SELECT service_id, chassis_number, fault_code, service_date, previous_service_id, previous_date,
       CAST(service_date - previous_date AS INTEGER) AS days_between
FROM p
WHERE previous_service_id IS NOT NULL AND previous_service_id <> service_id
  AND service_date - previous_date BETWEEN 0 AND {COMEBACK_DAYS}"""

TECHNICIAN_COMEBACK_RATE_SQL = f"""
WITH booked AS (
  SELECT DISTINCT technician_id, service_id, chassis_number, service_date,
         unnest(list_distinct(regexp_extract_all(upper(fault_code), '[A-Z][0-9A-F]{{4}}'))) AS fault_code
  FROM service
  WHERE technician_id IS NOT NULL AND chassis_number IS NOT NULL AND service_date IS NOT NULL AND fault_code IS NOT NULL
),
returned AS ({REPEAT_REPAIR_SQL}),
counts AS (
  SELECT technician_id, COUNT(*) AS repairs, COUNT(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM returned r WHERE r.previous_service_id = b.service_id AND r.chassis_number = b.chassis_number
      AND r.previous_date = b.service_date AND r.fault_code = b.fault_code)) AS comebacks
  FROM booked b GROUP BY technician_id
)
SELECT technician_id, technician_name, repairs, comebacks,
       {rounded_percent_sql("comebacks", "repairs", precision=5)} AS comeback_pct
FROM counts LEFT JOIN technicians USING (technician_id)"""

SERVICE_VISITS_SQL = f"""
WITH e AS (
  SELECT DISTINCT service_id, chassis_number, service_dealer_id, service_date, service_amount FROM service
  WHERE chassis_number IS NOT NULL AND service_dealer_id IS NOT NULL AND service_date IS NOT NULL
),
o AS (
  SELECT *, CASE WHEN LAG(service_date) OVER w IS NULL
                   OR service_date - LAG(service_date) OVER w > {VISIT_GAP_DAYS} THEN 1 ELSE 0 END AS is_start
  FROM e WINDOW w AS (PARTITION BY chassis_number, service_dealer_id ORDER BY service_date, service_id)
),
v AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY chassis_number, service_dealer_id ORDER BY service_date, service_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM o
)
SELECT chassis_number, service_dealer_id, MIN(service_date) AS visit_start, MAX(service_date) AS visit_end,
       COUNT(DISTINCT service_id) AS events,
       CAST(COALESCE(SUM(service_amount), 0) AS DECIMAL(20,2)) AS amount
FROM v GROUP BY chassis_number, service_dealer_id, visit_no"""

FIRST_SERVICE_LAG_SQL = """
WITH fs AS (
  SELECT chassis_number, MIN(sale_date) AS first_sale FROM vehicle_sales
  WHERE sale_date IS NOT NULL GROUP BY 1
),
lag AS (
  SELECT v.model, v.chassis_number, MIN(s.service_date) - MIN(f.first_sale) AS lag
  FROM vehicles v JOIN fs f ON f.chassis_number = v.chassis_number
  JOIN service s ON s.chassis_number = v.chassis_number AND s.service_date >= f.first_sale
  GROUP BY v.model, v.chassis_number
),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model ORDER BY lag) AS pos, COUNT(*) OVER (PARTITION BY model) AS n
  FROM lag
)
SELECT model, COUNT(*) AS vehicles, AVG(lag) AS avg_days,
       CAST(MIN(lag) FILTER (WHERE pos = (n + 1) // 2) AS INTEGER) AS median_days,
       CAST(MAX(lag) AS INTEGER) AS max_days
FROM o GROUP BY model"""

CROSS_DEALER_SERVICE_SQL = """
WITH ranked AS (
  SELECT chassis_number, sales_dealer_id,
         ROW_NUMBER() OVER (PARTITION BY chassis_number ORDER BY sale_date, sales_dealer_id) AS r
  FROM vehicle_sales WHERE sale_date IS NOT NULL AND sales_dealer_id IS NOT NULL
),
sellers AS (SELECT chassis_number, sales_dealer_id AS seller FROM ranked WHERE r = 1),
ev AS (SELECT DISTINCT service_id, chassis_number, service_dealer_id FROM service),
sold AS (SELECT seller, COUNT(*) AS vehicles_sold FROM sellers GROUP BY 1),
ret AS (
  SELECT s.seller, COUNT(*) AS service_events,
         COUNT(*) FILTER (WHERE e.service_dealer_id = s.seller) AS retained_events
  FROM ev e JOIN sellers s ON s.chassis_number = e.chassis_number GROUP BY 1
)
SELECT sold.seller AS seller_dealer_id, vehicles_sold, COALESCE(service_events, 0) AS service_events,
       COALESCE(retained_events, 0) AS retained_events,
       {pct} AS retention_pct
FROM sold LEFT JOIN ret ON ret.seller = sold.seller""".format(
    pct="(CASE WHEN service_events IS NULL THEN NULL ELSE "
    + "TRY_CAST(CAST((retained_events * 20000 + service_events) // (2 * service_events) AS DECIMAL(38,0)) "
    + "* CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(5,2)) END)"
)
