"""Dealer revenue mix and the warranty-risk report.

The report ranks dealers by the share of their revenue that comes from
warranty work and flags a share of 6% or more as suspicious. Its rules:

* facts are aggregated *before* they meet the dealer table, so a dealer
  with many sales and many service rows is not multiplied out;
* the denominator is vehicle sales plus warranty, maintenance and repair
  service; any other (or NULL) service type counts nowhere;
* service revenue belongs to the dealer that did the work;
* dealer ids match exactly (case and spaces matter); facts of unknown or
  NULL dealers vanish, and dealers whose total is not positive are dropped;
* the share is rounded half away from zero to 2 places, exactly, and the
  threshold tests the rounded value.

Plan shape: both fact tables are pruned to (dealer id, amounts) at the scan,
unioned into one narrow stream and aggregated once, with map-side partial
aggregation. The hot fleet dealer therefore never concentrates rows in one
task: each map task ships one partial row per dealer. The aggregated facts
have one row per distinct dealer id, so the join with the dealer table is a
small join that adaptive execution turns into a broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.functions.exact import rounded_quotient, rounded_percent, rounded_percent_sql
from servicebay.functions.text import month_start
from servicebay.session import materialize

# Service types the report counts, matched exactly.
REPORTED_SERVICE_TYPES = ("WARRANTY", "MAINTENANCE", "REPAIR")
# Labels of the risk flag.
SUSPICIOUS = "🚨 SUSPICIOUS"
NORMAL = "Normal"
# Warranty share, in percent, from which a dealer is flagged.
DEFAULT_THRESHOLD = 6.0

MONEY = DecimalType(20, 2)
PERCENT = DecimalType(10, 2)
STREAMS = ("sales_revenue", "warranty_revenue", "maintenance_revenue", "repair_revenue")


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _type_amount(service_type: str) -> Column:
    return F.when(F.col("service_type") == service_type, F.col("service_amount"))


def sales_by_dealer(sales: DataFrame) -> DataFrame:
    """Sales revenue and row count per raw sales dealer id (NULL is a group)."""
    return sales.groupBy("sales_dealer_id").agg(
        F.sum("sale_price").cast(MONEY).alias("sales_revenue"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def service_by_dealer(service: DataFrame) -> DataFrame:
    """Warranty, maintenance and repair amounts per raw servicing dealer id, one pass."""
    return service.groupBy("service_dealer_id").agg(
        *[
            F.coalesce(F.sum(_type_amount(t)), _zero()).cast(MONEY).alias(name)
            for t, name in zip(REPORTED_SERVICE_TYPES, STREAMS[1:])
        ]
    )


def revenue_facts(sales: DataFrame, service: DataFrame, *, by_month: bool = False) -> DataFrame:
    """Sales and reported service rows as one narrow stream of dealer amounts.

    Columns: ``dealer_id`` (raw), optionally ``month``, and the four revenue
    streams, each NULL where the row does not contribute. With ``by_month``
    rows without a date are left out.
    """
    null_money = F.lit(None).cast(MONEY)
    sale_cols = [F.col("sales_dealer_id").alias("dealer_id")]
    svc_cols = [F.col("service_dealer_id").alias("dealer_id")]
    sales_rows = sales.filter(F.col("sales_dealer_id").isNotNull())
    svc_rows = service.filter(
        F.col("service_dealer_id").isNotNull() & F.col("service_type").isin(*REPORTED_SERVICE_TYPES)
    )
    if by_month:
        sales_rows = sales_rows.filter(F.col("sale_date").isNotNull())
        svc_rows = svc_rows.filter(F.col("service_date").isNotNull())
        sale_cols.append(month_start(F.col("sale_date")).alias("month"))
        svc_cols.append(month_start(F.col("service_date")).alias("month"))
    s = sales_rows.select(
        *sale_cols,
        F.col("sale_price").cast(MONEY).alias("sales_revenue"),
        null_money.alias("warranty_revenue"),
        null_money.alias("maintenance_revenue"),
        null_money.alias("repair_revenue"),
    )
    v = svc_rows.select(
        *svc_cols,
        null_money.alias("sales_revenue"),
        *[_type_amount(t).cast(MONEY).alias(name) for t, name in zip(REPORTED_SERVICE_TYPES, STREAMS[1:])],
    )
    return s.unionByName(v)


def _sum_streams(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(*[F.sum(c).cast(MONEY).alias(c) for c in STREAMS])


def _with_total(df: DataFrame) -> DataFrame:
    filled = df.select(
        *[c for c in df.columns if c not in STREAMS],
        *[F.coalesce(F.col(c), _zero()).alias(c) for c in STREAMS],
    )
    total = sum((F.col(c) for c in STREAMS[1:]), F.col(STREAMS[0]))
    return filled.withColumn("total_revenue", total.cast(MONEY))


def revenue_mix(dealers: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """Per dealer: sales, warranty, maintenance and repair revenue and their total.

    One row per dealer whose total is positive.
    """
    sums = _sum_streams(revenue_facts(sales, service), ["dealer_id"])
    mix = dealers.select("dealer_id", "dealer_name", "region").join(sums, "dealer_id", "left")
    return _with_total(mix).filter(F.col("total_revenue") > 0)


def mix_from_sums(dealers: DataFrame, sums: DataFrame) -> DataFrame:
    """The revenue mix from per-raw-dealer-id sums of the four streams."""
    mix = dealers.select("dealer_id", "dealer_name", "region").join(sums, "dealer_id", "left")
    return _with_total(mix).filter(F.col("total_revenue") > 0)


def _flag(pct: Column, threshold: float) -> Column:
    return F.when(pct >= F.lit(Decimal(str(threshold))), F.lit(SUSPICIOUS)).otherwise(F.lit(NORMAL))


def with_risk_flag(mix: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Adds the rounded warranty share and the suspicious/normal flag."""
    pct = rounded_percent("warranty_revenue", "total_revenue")
    return mix.withColumn("warranty_pct", pct).withColumn("risk_flag", _flag(F.col("warranty_pct"), threshold))


def risk_flags(
    dealers: DataFrame, sales: DataFrame, service: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every dealer with positive revenue, its rounded warranty share and flag."""
    flagged = with_risk_flag(revenue_mix(dealers, sales, service), threshold)
    return flagged.select("dealer_id", "dealer_name", "region", "total_revenue", "warranty_pct", "risk_flag")


def warranty_report(
    dealers: DataFrame,
    sales: DataFrame,
    service: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = 10,
) -> DataFrame:
    """The k dealers with the highest warranty share, flagged, ranked 1..k.

    The limit applies whatever the flag; ties break by dealer_id. The sort
    and limit plan as a per-partition top-k followed by a merge, so only k
    rows per partition move.
    """
    flagged = with_risk_flag(revenue_mix(dealers, sales, service), threshold)
    order = [F.col("warranty_pct").desc_nulls_last(), F.col("dealer_id").asc()]
    top = flagged.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "dealer_id", "dealer_name", "region", *STREAMS, "total_revenue", "warranty_pct", "risk_flag"
    )


def warranty_share_by_region(flags: DataFrame) -> DataFrame:
    """Warranty share and flagged-dealer count per region, from risk-flag rows.

    ``flags`` needs warranty_revenue; pass :func:`with_risk_flag` output.
    """
    grouped = flags.groupBy("region").agg(
        F.count(F.lit(1)).alias("dealers"),
        F.count(F.when(F.col("risk_flag") == SUSPICIOUS, 1)).alias("flagged_dealers"),
        F.sum("warranty_revenue").cast(MONEY).alias("warranty_revenue"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
    )
    return grouped.withColumn("warranty_pct", rounded_percent("warranty_revenue", "total_revenue"))


def _with_group_median(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Adds the exact median of ``value`` within ``group`` (mean of the two middle values)."""
    part = Window.partitionBy(group)
    pos = "_pos"
    n = "_n"
    staged = df.withColumn(pos, F.row_number().over(part.orderBy(F.col(value)))).withColumn(
        n, F.count(F.lit(1)).over(part)
    )
    middle = (F.col(pos) == F.call_function("div", F.col(n) + 1, F.lit(2))) | (
        F.col(pos) == F.call_function("div", F.col(n), F.lit(2)) + 1
    )
    return staged.withColumn(out, F.avg(F.when(middle, F.col(value))).over(part)).drop(pos, n)


def rank_in_region(flags: DataFrame) -> DataFrame:
    """Rank of each dealer's warranty share within its region, and distance to the region median.

    Regions group the dealer table, so each window partition is bounded by
    the number of dealers in a region.
    """
    part = Window.partitionBy("region")
    ranked = flags.select(
        "dealer_id",
        "region",
        "warranty_pct",
        F.rank().over(part.orderBy(F.col("warranty_pct").desc())).alias("region_rank"),
        F.count(F.lit(1)).over(part).alias("region_dealers"),
    )
    with_median = _with_group_median(ranked, "region", "warranty_pct", "_median")
    above = F.round(F.col("warranty_pct") - F.col("_median"), 2).cast(PERCENT)
    return with_median.withColumn("pct_above_region_median", above).drop("_median")


def outlier_scores(flags: DataFrame) -> DataFrame:
    """Robust z-score of each dealer's warranty share against its region.

    ``robust_z = (pct - median) / (1.4826 * MAD)``, NULL when MAD is 0. The
    median and MAD are exact decimals; only the score is floating point.
    """
    base = flags.select("dealer_id", "region", "warranty_pct")
    with_m = _with_group_median(base, "region", "warranty_pct", "_m")
    with_dev = with_m.withColumn("_dev", F.abs(F.col("warranty_pct") - F.col("_m")))
    with_mad = _with_group_median(with_dev, "region", "_dev", "_mad")
    z = (F.col("warranty_pct") - F.col("_m")).cast("double") / (F.lit(1.4826) * F.col("_mad").cast("double"))
    return with_mad.select(
        "dealer_id",
        "region",
        "warranty_pct",
        F.col("_m").cast("double").alias("region_median"),
        F.col("_mad").cast("double").alias("region_mad"),
        F.when(F.col("_mad") != 0, z).alias("robust_z"),
    )


def warranty_monthly(
    dealers: DataFrame, sales: DataFrame, service: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Warranty share per dealer and calendar month of the fact date."""
    sums = _sum_streams(revenue_facts(sales, service, by_month=True), ["dealer_id", "month"])
    known = sums.join(dealers.select("dealer_id"), "dealer_id", "left_semi")
    mix = _with_total(known).filter(F.col("total_revenue") > 0)
    flagged = with_risk_flag(mix, threshold)
    return flagged.select(
        "dealer_id", "month", "sales_revenue", "warranty_revenue", "total_revenue", "warranty_pct", "risk_flag"
    )


def claim_denial_rate(dealers: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """Share of each dealer's warranty claims denied per month, next to its warranty share and flag.

    A claim is a distinct ``service_id``; re-sent copies count once, and as denied if any of them is.
    Claims without a date or of an unknown dealer are left out.
    """
    denied = F.upper(F.regexp_replace("claim_status", r"^\s+|\s+$", "")) == "DENIED"
    claims = service.filter("service_type = 'WARRANTY' and service_date is not null").select(
        F.col("service_dealer_id").alias("dealer_id"),
        month_start(F.col("service_date")).alias("month"),
        "service_id",
        F.coalesce(denied, F.lit(False)).alias("denied"),
    )
    each = claims.groupBy("dealer_id", "month", "service_id").agg(F.bool_or("denied").alias("denied"))
    counts = each.groupBy("dealer_id", "month").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("denied").alias("denied_claims")
    )
    counts = counts.join(dealers.select("dealer_id"), "dealer_id", "left_semi")
    shares = warranty_monthly(dealers, sales, service).select("dealer_id", "month", "warranty_pct", "risk_flag")
    pct = rounded_quotient("denied_claims", "claims", factor=100).cast("decimal(5,2)")
    return counts.withColumn("denial_pct", pct).join(shares, ["dealer_id", "month"], "left").select(
        "dealer_id", "month", "claims", "denied_claims", "denial_pct", "warranty_pct", "risk_flag"
    )


def suspicious_dealer_technicians(
    dealers: DataFrame, sales: DataFrame, service: DataFrame, technicians: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each suspicious dealer, the technicians behind its warranty revenue.

    ``share_pct`` is a technician's part of the dealer's warranty revenue, ``pct_without``
    the dealer's warranty share if that part were taken out of its revenue. Work without a
    technician is one row of its own.
    """
    flagged = with_risk_flag(revenue_mix(dealers, sales, service), threshold).filter(F.col("risk_flag") == SUSPICIOUS)
    dealer = flagged.select("dealer_id", F.col("warranty_revenue").alias("_warranty"), F.col("total_revenue").alias("_total"))
    work = (
        service.filter("service_type = 'WARRANTY'")
        .groupBy(F.col("service_dealer_id").alias("dealer_id"), "technician_id")
        .agg(F.coalesce(F.sum("service_amount").cast(MONEY), _zero()).alias("warranty_revenue"))
    )
    people = technicians.select("technician_id", "technician_name", "hire_date", "performance_rating")
    left = (F.col("_total") - F.col("warranty_revenue")).cast(MONEY)
    without = rounded_percent((F.col("_warranty") - F.col("warranty_revenue")).cast(MONEY), left, precision=20)
    return work.join(dealer, "dealer_id").join(people, "technician_id", "left").select(
        "dealer_id",
        *people.columns,
        "warranty_revenue",
        rounded_percent("warranty_revenue", "_warranty", precision=20).alias("share_pct"),
        F.when(left > 0, without).alias("pct_without"),
    )


def flag_history(
    dealers: DataFrame, sales: DataFrame, service: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Month by month, each dealer's cumulative warranty share, flag and flag changes.

    Facts are first reduced to one row per (dealer, month). Each dealer then
    gets every month from its first fact month to the last month holding any
    fact (a per-dealer ``sequence``, not a dealer x month cross product), and
    running sums over those months. Window partitions hold one dealer's
    months, bounded by the time span.
    """
    monthly = _sum_streams(revenue_facts(sales, service, by_month=True), ["dealer_id", "month"])
    # Dealers x months rows, read three times below: the facts are scanned once.
    monthly = materialize(monthly.join(dealers.select("dealer_id"), "dealer_id", "left_semi"))
    # One row: the last month of any dated fact, reported or not; a single-row broadcast.
    dates = sales.agg(F.max("sale_date").alias("d")).union(service.agg(F.max("service_date")))
    last = dates.agg(month_start(F.max("d")).alias("_last"))
    spans = monthly.groupBy("dealer_id").agg(F.min("month").alias("_first"))
    grid = spans.crossJoin(F.broadcast(last)).select(
        "dealer_id", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")
    )
    dense = grid.join(monthly, ["dealer_id", "month"], "left")
    running = Window.partitionBy("dealer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = dense.select(
        "dealer_id",
        "month",
        *[F.coalesce(F.sum(c).over(running), _zero()).cast(MONEY).alias(c) for c in STREAMS],
    )
    kept = with_risk_flag(_with_total(cumulative).filter(F.col("total_revenue") > 0), threshold)
    prev = F.lag("risk_flag").over(Window.partitionBy("dealer_id").orderBy("month"))
    changed = F.coalesce(F.col("risk_flag") != prev, F.lit(False))
    return kept.select(
        "dealer_id", "month", "total_revenue", "warranty_pct", "risk_flag", changed.alias("flag_changed")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests: the same results stated directly.

_MIX_CTE = """
sales_sum AS (
  SELECT sales_dealer_id AS dealer_id, SUM(sale_price) AS amount
  FROM vehicle_sales GROUP BY 1
),
service_sum AS (
  SELECT service_dealer_id AS dealer_id,
         SUM(CASE WHEN service_type = 'WARRANTY' THEN service_amount END) AS w,
         SUM(CASE WHEN service_type = 'MAINTENANCE' THEN service_amount END) AS m,
         SUM(CASE WHEN service_type = 'REPAIR' THEN service_amount END) AS r
  FROM service GROUP BY 1
),
mix_all AS (
  SELECT d.dealer_id, d.dealer_name, d.region,
         CAST(COALESCE(s.amount, 0) AS DECIMAL(20,2)) AS sales_revenue,
         CAST(COALESCE(v.w, 0) AS DECIMAL(20,2)) AS warranty_revenue,
         CAST(COALESCE(v.m, 0) AS DECIMAL(20,2)) AS maintenance_revenue,
         CAST(COALESCE(v.r, 0) AS DECIMAL(20,2)) AS repair_revenue,
         CAST(COALESCE(s.amount, 0) + COALESCE(v.w, 0) + COALESCE(v.m, 0) + COALESCE(v.r, 0)
              AS DECIMAL(20,2)) AS total_revenue
  FROM dealers d
  LEFT JOIN sales_sum s ON s.dealer_id = d.dealer_id
  LEFT JOIN service_sum v ON v.dealer_id = d.dealer_id
),
mix AS (SELECT * FROM mix_all WHERE total_revenue > 0),
flags AS (
  SELECT *, {pct} AS warranty_pct,
         CASE WHEN {pct} >= 6.00 THEN '🚨 SUSPICIOUS' ELSE 'Normal' END AS risk_flag
  FROM mix
)
""".format(pct=rounded_percent_sql("warranty_revenue", "total_revenue"))

DEALER_REVENUE_MIX_SQL = f"WITH {_MIX_CTE} SELECT * FROM mix"

DEALER_RISK_FLAG_SQL = f"""WITH {_MIX_CTE}
SELECT dealer_id, dealer_name, region, total_revenue, warranty_pct, risk_flag FROM flags"""

DEALER_WARRANTY_TOP10_SQL = f"""WITH {_MIX_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY warranty_pct DESC, dealer_id) AS INTEGER) AS rank,
       dealer_id, dealer_name, region, sales_revenue, warranty_revenue, maintenance_revenue,
       repair_revenue, total_revenue, warranty_pct, risk_flag
FROM flags ORDER BY warranty_pct DESC, dealer_id LIMIT 10"""

SUSPICIOUS_DEALER_TECHNICIANS_SQL = f"""WITH {_MIX_CTE},
work AS (
  SELECT service_dealer_id AS dealer_id, technician_id,
         CAST(COALESCE(SUM(service_amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM service WHERE service_type = 'WARRANTY' GROUP BY ALL
)
SELECT w.dealer_id, w.technician_id, technician_name, hire_date, performance_rating, revenue AS warranty_revenue,
       {rounded_percent_sql("revenue", "warranty_revenue", precision=20)} AS share_pct,
       CASE WHEN total_revenue > revenue THEN
         {rounded_percent_sql("warranty_revenue - revenue", "total_revenue - revenue", precision=20)} END AS pct_without
FROM work w JOIN flags f ON f.dealer_id = w.dealer_id AND f.risk_flag = '{SUSPICIOUS}'
LEFT JOIN technicians t ON t.technician_id = w.technician_id"""

SALES_BY_DEALER_SQL = """
SELECT sales_dealer_id, CAST(SUM(sale_price) AS DECIMAL(20,2)) AS sales_revenue, COUNT(*) AS sale_rows
FROM vehicle_sales GROUP BY sales_dealer_id"""

SERVICE_BY_DEALER_SQL = """
SELECT service_dealer_id,
  CAST(COALESCE(SUM(CASE WHEN service_type = 'WARRANTY' THEN service_amount END), 0) AS DECIMAL(20,2)) AS warranty_revenue,
  CAST(COALESCE(SUM(CASE WHEN service_type = 'MAINTENANCE' THEN service_amount END), 0) AS DECIMAL(20,2)) AS maintenance_revenue,
  CAST(COALESCE(SUM(CASE WHEN service_type = 'REPAIR' THEN service_amount END), 0) AS DECIMAL(20,2)) AS repair_revenue
FROM service GROUP BY service_dealer_id"""

WARRANTY_SHARE_BY_REGION_SQL = """WITH {cte},
g AS (
  SELECT region, COUNT(*) AS dealers,
         COUNT(*) FILTER (WHERE risk_flag = '🚨 SUSPICIOUS') AS flagged_dealers,
         CAST(SUM(warranty_revenue) AS DECIMAL(20,2)) AS warranty_revenue,
         CAST(SUM(total_revenue) AS DECIMAL(20,2)) AS total_revenue
  FROM flags GROUP BY region
)
SELECT *, {pct} AS warranty_pct FROM g""".format(
    cte=_MIX_CTE, pct=rounded_percent_sql("warranty_revenue", "total_revenue")
)

_MEDIAN_CTE = """
ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY {v}) AS pos,
         COUNT(*) OVER (PARTITION BY region) AS n
  FROM {src}
),
{name} AS (
  SELECT region,
         CASE WHEN COUNT(*) = 2 THEN CAST(SUM({v}) AS DECIMAL(18,2)) * CAST('0.5' AS DECIMAL(2,1)) ELSE CAST(SUM({v}) AS DECIMAL(18,2)) END AS med
  FROM ordered WHERE pos = (n + 1) // 2 OR pos = n // 2 + 1 GROUP BY region
)"""

DEALER_RANK_IN_REGION_SQL = """WITH {cte}, {med}
SELECT f.dealer_id, f.region, f.warranty_pct,
       CAST(RANK() OVER (PARTITION BY f.region ORDER BY f.warranty_pct DESC) AS INTEGER) AS region_rank,
       COUNT(*) OVER (PARTITION BY f.region) AS region_dealers,
       CAST(ROUND(f.warranty_pct - m.med, 2) AS DECIMAL(10,2)) AS pct_above_region_median
FROM flags f JOIN medians m ON f.region IS NOT DISTINCT FROM m.region""".format(
    cte=_MIX_CTE, med=_MEDIAN_CTE.format(v="warranty_pct", src="flags", name="medians")
)

DEALER_OUTLIER_SCORE_SQL = """WITH {cte}, {med},
dev AS (
  SELECT f.dealer_id, f.region, f.warranty_pct, m.med, abs(f.warranty_pct - m.med) AS d
  FROM flags f JOIN medians m ON f.region IS NOT DISTINCT FROM m.region
),
ordered2 AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY d) AS pos2,
         COUNT(*) OVER (PARTITION BY region) AS n2 FROM dev
),
mads AS (
  SELECT region, CASE WHEN COUNT(*) = 2 THEN CAST(SUM(d) AS DECIMAL(18,3)) * CAST('0.5' AS DECIMAL(2,1)) ELSE CAST(SUM(d) AS DECIMAL(18,3)) END AS mad
  FROM ordered2 WHERE pos2 = (n2 + 1) // 2 OR pos2 = n2 // 2 + 1 GROUP BY region
)
SELECT v.dealer_id, v.region, v.warranty_pct, CAST(v.med AS DOUBLE) AS region_median,
       CAST(x.mad AS DOUBLE) AS region_mad,
       CASE WHEN x.mad = 0 THEN NULL
            ELSE CAST(v.warranty_pct - v.med AS DOUBLE) / (1.4826 * CAST(x.mad AS DOUBLE)) END AS robust_z
FROM dev v JOIN mads x ON v.region IS NOT DISTINCT FROM x.region""".format(
    cte=_MIX_CTE, med=_MEDIAN_CTE.format(v="warranty_pct", src="flags", name="medians")
)

_MONTHLY_FACTS_CTE = """
facts AS (
  SELECT sales_dealer_id AS dealer_id, date_trunc('month', sale_date) AS month,
         sale_price AS s, NULL AS w, NULL AS m, NULL AS r
  FROM vehicle_sales WHERE sale_date IS NOT NULL
  UNION ALL
  SELECT service_dealer_id, date_trunc('month', service_date), NULL,
         CASE WHEN service_type = 'WARRANTY' THEN service_amount END,
         CASE WHEN service_type = 'MAINTENANCE' THEN service_amount END,
         CASE WHEN service_type = 'REPAIR' THEN service_amount END
  FROM service WHERE service_date IS NOT NULL
),
monthly AS (
  SELECT dealer_id, CAST(month AS DATE) AS month,
         COALESCE(SUM(s), 0) AS s, COALESCE(SUM(w), 0) AS w,
         COALESCE(SUM(m), 0) AS m, COALESCE(SUM(r), 0) AS r
  FROM facts WHERE dealer_id IN (SELECT dealer_id FROM dealers)
  GROUP BY 1, 2
)"""

DEALER_WARRANTY_MONTHLY_SQL = """WITH {facts},
t AS (
  SELECT dealer_id, month, CAST(s AS DECIMAL(20,2)) AS sales_revenue,
         CAST(w AS DECIMAL(20,2)) AS warranty_revenue,
         CAST(s + w + m + r AS DECIMAL(20,2)) AS total_revenue
  FROM monthly
)
SELECT *, {pct} AS warranty_pct,
       CASE WHEN {pct} >= 6.00 THEN '🚨 SUSPICIOUS' ELSE 'Normal' END AS risk_flag
FROM t WHERE total_revenue > 0""".format(
    facts=_MONTHLY_FACTS_CTE, pct=rounded_percent_sql("warranty_revenue", "total_revenue")
)

DEALER_FLAG_HISTORY_SQL = """WITH {facts},
bounds AS (
  SELECT DATE_TRUNC('month', GREATEST((SELECT MAX(sale_date) FROM vehicle_sales), (SELECT MAX(service_date) FROM service))) AS last_month
),
firsts AS (SELECT dealer_id, MIN(month) AS first_month FROM monthly GROUP BY 1),
grid AS (
  SELECT f.dealer_id, CAST(g.month AS DATE) AS month
  FROM firsts f, bounds b, generate_series(f.first_month, b.last_month, INTERVAL 1 MONTH) AS g(month)
),
cum AS (
  SELECT g.dealer_id, g.month,
         SUM(COALESCE(m.w, 0)) OVER w AS cw,
         SUM(COALESCE(m.s, 0) + COALESCE(m.w, 0) + COALESCE(m.m, 0) + COALESCE(m.r, 0)) OVER w AS ct
  FROM grid g LEFT JOIN monthly m ON m.dealer_id = g.dealer_id AND m.month = g.month
  WINDOW w AS (PARTITION BY g.dealer_id ORDER BY g.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (
  SELECT dealer_id, month, CAST(ct AS DECIMAL(20,2)) AS total_revenue,
         {pct} AS warranty_pct
  FROM cum WHERE ct > 0
),
flagged AS (
  SELECT *, CASE WHEN warranty_pct >= 6.00 THEN '🚨 SUSPICIOUS' ELSE 'Normal' END AS risk_flag FROM kept
)
SELECT dealer_id, month, total_revenue, warranty_pct, risk_flag,
       COALESCE(risk_flag <> LAG(risk_flag) OVER (PARTITION BY dealer_id ORDER BY month), FALSE) AS flag_changed
FROM flagged""".format(facts=_MONTHLY_FACTS_CTE, pct=rounded_percent_sql("cw", "ct"))

# The flags CTE (dealer rows with warranty_pct and risk_flag) for statements built on the report.
FLAGS_CTE = _MIX_CTE
