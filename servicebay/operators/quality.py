"""Data-quality jobs over the star schema.

Spark's catalog does not enforce keys, so every declared rule becomes a job
that returns its violations as rows. Each check is one aggregation per
table: keys are grouped once (partial aggregation collapses repeats before
the shuffle) and references are reduced to their distinct values before
the anti join with the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.operators.revenue import REPORTED_SERVICE_TYPES

MONEY = DecimalType(20, 2)

# Upper-case table names used by the row-count verification, in load order.
COUNTED_TABLES = (
    ("DEALERS", "dealers"),
    ("VEHICLES", "vehicles"),
    ("TECHNICIANS", "technicians"),
    ("SALES", "vehicle_sales"),
    ("SERVICE", "service"),
)

# Row counts the original workshop data set expects after loading.
EXPECTED_ROW_COUNTS = {"DEALERS": 50, "VEHICLES": 5000, "TECHNICIANS": 200, "SALES": 5000, "SERVICE": 24560}

# Primary keys: table -> key column.
PRIMARY_KEYS = (
    ("dealers", "dealer_id"),
    ("vehicles", "chassis_number"),
    ("technicians", "technician_id"),
    ("service", "service_id"),
)

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("technicians", "current_dealer_id", "dealers", "dealer_id"),
    ("vehicle_sales", "chassis_number", "vehicles", "chassis_number"),
    ("vehicle_sales", "sales_dealer_id", "dealers", "dealer_id"),
    ("service", "chassis_number", "vehicles", "chassis_number"),
    ("service", "service_dealer_id", "dealers", "dealer_id"),
    ("service", "technician_id", "technicians", "technician_id"),
)

# Declared maximum text lengths of the star schema: (table, column, length).
DECLARED_LENGTHS = (
    ("dealers", "dealer_id", 20),
    ("dealers", "dealer_name", 200),
    ("dealers", "region", 50),
    ("vehicles", "chassis_number", 20),
    ("vehicles", "model", 20),
    ("vehicles", "engine_type", 50),
    ("technicians", "technician_id", 20),
    ("technicians", "technician_name", 100),
    ("technicians", "current_dealer_id", 20),
    ("technicians", "specialization", 100),
    ("technicians", "certification_level", 50),
    ("vehicle_sales", "chassis_number", 20),
    ("vehicle_sales", "sales_dealer_id", 20),
    ("service", "chassis_number", 20),
    ("service", "service_dealer_id", 20),
    ("service", "technician_id", 20),
    ("service", "service_type", 20),
    ("service", "parts_replaced", 500),
    ("service", "fault_code", 20),
    ("service", "claim_status", 20),
    ("service", "warranty_type", 50),
    ("service", "customer_pay", 1),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for the five star tables; an empty table counts 0."""
    return _union(
        [
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(label).alias("table_name"), "row_count"
            )
            for label, name in COUNTED_TABLES
        ]
    )


def reconcile_counts(
    spark: SparkSession, counts: DataFrame, expected: dict[str, int] | None = None
) -> DataFrame:
    """Actual against expected row counts, one row per table name on either side."""
    expected = EXPECTED_ROW_COUNTS if expected is None else expected
    exp = spark.createDataFrame(list(expected.items()), "table_name string, expected_count bigint")
    joined = counts.withColumnRenamed("row_count", "actual_count").join(exp, "table_name", "full_outer")
    diff = F.col("actual_count") - F.col("expected_count")
    return joined.select(
        "table_name",
        "actual_count",
        "expected_count",
        diff.alias("difference"),
        F.coalesce(F.col("actual_count") == F.col("expected_count"), F.lit(False)).alias("matches"),
    )


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate key values and NULL keys of the four keyed tables.

    One aggregation per table: the NULL group gives the NULL row, groups of
    two or more give DUPLICATE rows.
    """
    frames = []
    for table, key in PRIMARY_KEYS:
        grouped = tables[table].groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        problem = F.when(F.col("key_value").isNull(), F.lit("NULL")).when(
            F.col("row_count") > 1, F.lit("DUPLICATE")
        )
        frames.append(
            grouped.select(F.lit(table).alias("table_name"), "key_value", problem.alias("problem"), "row_count")
        )
    return _union(frames).filter(F.col("problem").isNotNull())


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references without a parent, with the number of child rows holding each."""
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        refs = (
            tables[child]
            .filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("orphan_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = tables[parent].select(F.col(key).alias("orphan_value"))
        orphans = refs.join(parents, "orphan_value", "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "orphan_value", "row_count"
            )
        )
    return _union(frames)


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared text column: its limit, longest value, over-long and NULL counts.

    One scan per table computes all of its columns' statistics.
    """
    frames = []
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, col, limit in DECLARED_LENGTHS:
        by_table.setdefault(table, []).append((col, limit))
    for table, cols in by_table.items():
        aggs = []
        for col, limit in cols:
            length = F.length(F.col(col))
            aggs += [
                F.max(length).alias(f"{col}__max"),
                F.count(F.when(length > limit, 1)).alias(f"{col}__long"),
                F.count(F.when(F.col(col).isNull(), 1)).alias(f"{col}__nulls"),
            ]
        stats = tables[table].agg(*aggs)
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.lit(limit).alias("max_allowed"),
                        F.col(f"{col}__max").alias("max_length"),
                        F.col(f"{col}__long").alias("too_long"),
                        F.col(f"{col}__nulls").alias("null_count"),
                    )
                    for col, limit in cols
                ]
            )
        )
        frames.append(stats.select(F.lit(table).alias("table_name"), rows))
    return _union(frames)


def service_type_audit(service: DataFrame) -> DataFrame:
    """Every raw service_type value with its rows, amount and whether the report counts it."""
    grouped = service.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("service_rows"),
        F.sum("service_amount").cast(MONEY).alias("amount_sum"),
    )
    counted = F.coalesce(F.col("service_type").isin(*REPORTED_SERVICE_TYPES), F.lit(False))
    return grouped.withColumn("counted_in_report", counted)


def _normalized_id(c: Column) -> Column:
    return F.upper(F.btrim(c, F.lit(" \t")))


def unattributed_revenue(dealers: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """Sales and reported service revenue whose dealer id is NULL or unknown.

    Facts are aggregated per (source, raw id) first; only those few groups
    meet the dealer table. ``near_match`` names the dealer the raw id would
    match after trimming spaces and tabs and upper-casing.
    """
    facts = sales.select(
        F.lit("SALES").alias("source"),
        F.col("sales_dealer_id").alias("dealer_id_raw"),
        F.col("sale_price").alias("amount"),
    ).unionByName(
        service.filter(F.col("service_type").isin(*REPORTED_SERVICE_TYPES)).select(
            F.lit("SERVICE").alias("source"),
            F.col("service_dealer_id").alias("dealer_id_raw"),
            F.col("service_amount").alias("amount"),
        )
    )
    grouped = facts.groupBy("source", "dealer_id_raw").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("amount").cast(MONEY).alias("amount_sum")
    )
    ids = dealers.select(F.col("dealer_id").alias("dealer_id_raw"))
    unknown = grouped.join(ids, "dealer_id_raw", "left_anti")
    near = dealers.select(F.col("dealer_id").alias("near_match"))
    matched = unknown.join(near, _normalized_id(unknown["dealer_id_raw"]) == near["near_match"], "left")
    return matched.select("source", "dealer_id_raw", "fact_rows", "amount_sum", "near_match")


def service_before_sale(service: DataFrame, sales: DataFrame) -> DataFrame:
    """Service events dated before their vehicle's first recorded sale.

    First sale dates are one row per chassis (a partial min aggregation);
    repeated and re-sent service rows collapse to one row per
    (service_id, chassis_number, service_date).
    """
    first_sale = (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("chassis_number")
        .agg(F.min("sale_date").alias("first_sale_date"))
    )
    events = (
        service.filter(F.col("service_date").isNotNull() & F.col("chassis_number").isNotNull())
        .select("service_id", "chassis_number", "service_date")
        .distinct()
    )
    early = events.join(first_sale, "chassis_number").filter(F.col("service_date") < F.col("first_sale_date"))
    return early.select(
        "service_id",
        "chassis_number",
        "service_date",
        "first_sale_date",
        F.datediff("first_sale_date", "service_date").alias("days_before"),
    )


def mileage_rollbacks(service: DataFrame) -> DataFrame:
    """Service rows whose odometer is below a reading recorded on an earlier day.

    The running maximum runs over one row per (chassis, day), so a window
    partition holds at most one row per calendar day of a vehicle's history
    even for the busiest truck; the rows then join back on (chassis, day).
    """
    readings = service.filter(
        F.col("chassis_number").isNotNull() & F.col("service_date").isNotNull() & F.col("mileage").isNotNull()
    ).select("service_id", "chassis_number", "service_date", "mileage")
    daily = readings.groupBy("chassis_number", "service_date").agg(F.max("mileage").alias("_day_max"))
    earlier = Window.partitionBy("chassis_number").orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(
        "chassis_number", "service_date", F.max("_day_max").over(earlier).alias("prior_max_mileage")
    ).filter(F.col("prior_max_mileage").isNotNull())
    flagged = readings.distinct().join(prior, ["chassis_number", "service_date"])
    return flagged.filter(F.col("mileage") < F.col("prior_max_mileage")).select(
        "service_id", "chassis_number", "service_date", "mileage", "prior_max_mileage"
    )


def technician_dealer_mismatch(service: DataFrame, technicians: DataFrame) -> DataFrame:
    """Work booked at a dealer by a technician whose current dealer is another one (or NULL)."""
    booked = (
        service.filter(F.col("technician_id").isNotNull() & F.col("service_dealer_id").isNotNull())
        .groupBy("technician_id", "service_dealer_id")
        .agg(F.count(F.lit(1)).alias("service_rows"), F.sum("service_amount").cast(MONEY).alias("amount"))
    )
    techs = technicians.select("technician_id", "current_dealer_id")
    joined = booked.join(techs, "technician_id")
    other = F.col("current_dealer_id").isNull() | (F.col("current_dealer_id") != F.col("service_dealer_id"))
    return joined.filter(other).select(
        "technician_id", "current_dealer_id", "service_dealer_id", "service_rows", "amount"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, COUNT(*) AS row_count FROM {name}" for label, name in COUNTED_TABLES
)

ROW_COUNT_RECONCILE_SQL = """WITH actual AS ({counts}),
expected(table_name, expected_count) AS (VALUES {values})
SELECT COALESCE(a.table_name, e.table_name) AS table_name, a.row_count AS actual_count,
       CAST(e.expected_count AS BIGINT) AS expected_count,
       a.row_count - e.expected_count AS difference,
       COALESCE(a.row_count = e.expected_count, FALSE) AS matches
FROM actual a FULL OUTER JOIN expected e ON a.table_name = e.table_name""".format(
    counts=TABLE_ROW_COUNTS_SQL,
    values=", ".join(f"('{k}', {v})" for k, v in EXPECTED_ROW_COUNTS.items()),
)

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
        CASE WHEN {k} IS NULL THEN 'NULL' ELSE 'DUPLICATE' END AS problem, COUNT(*) AS row_count
    FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"""
    for t, k in PRIMARY_KEYS
)

FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS orphan_value, COUNT(*) AS row_count
    FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL)
    GROUP BY {col}"""
    for c, col, p, key in FOREIGN_KEYS
)

COLUMN_TYPE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{col}' AS column_name, {n} AS max_allowed,
        CAST(MAX(length({col})) AS INTEGER) AS max_length,
        COUNT(*) FILTER (WHERE length({col}) > {n}) AS too_long,
        COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {t}"""
    for t, col, n in DECLARED_LENGTHS
)

SERVICE_TYPE_AUDIT_SQL = """
SELECT service_type, COUNT(*) AS service_rows, CAST(SUM(service_amount) AS DECIMAL(20,2)) AS amount_sum,
       COALESCE(service_type IN ('WARRANTY', 'MAINTENANCE', 'REPAIR'), FALSE) AS counted_in_report
FROM service GROUP BY service_type"""

UNATTRIBUTED_REVENUE_SQL = """
WITH facts AS (
  SELECT 'SALES' AS source, sales_dealer_id AS dealer_id_raw, sale_price AS amount FROM vehicle_sales
  UNION ALL
  SELECT 'SERVICE', service_dealer_id, service_amount FROM service
  WHERE service_type IN ('WARRANTY', 'MAINTENANCE', 'REPAIR')
),
g AS (
  SELECT source, dealer_id_raw, COUNT(*) AS fact_rows, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount_sum
  FROM facts WHERE dealer_id_raw IS NULL OR dealer_id_raw NOT IN (SELECT dealer_id FROM dealers)
  GROUP BY 1, 2
)
SELECT g.*, d.dealer_id AS near_match
FROM g LEFT JOIN dealers d ON d.dealer_id = upper(trim(g.dealer_id_raw, ' ' || chr(9)))"""

SERVICE_BEFORE_SALE_CHECK_SQL = """
WITH first_sale AS (
  SELECT chassis_number, MIN(sale_date) AS first_sale_date FROM vehicle_sales
  WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT DISTINCT s.service_id, s.chassis_number, s.service_date, f.first_sale_date,
       CAST(f.first_sale_date - s.service_date AS INTEGER) AS days_before
FROM service s JOIN first_sale f ON f.chassis_number = s.chassis_number
WHERE s.service_date < f.first_sale_date"""

MILEAGE_ROLLBACK_CHECK_SQL = """
WITH r AS (
  SELECT DISTINCT service_id, chassis_number, service_date, mileage FROM service
  WHERE chassis_number IS NOT NULL AND service_date IS NOT NULL AND mileage IS NOT NULL
),
p AS (
  SELECT a.service_id, a.chassis_number, a.service_date, a.mileage,
         (SELECT MAX(b.mileage) FROM r b WHERE b.chassis_number = a.chassis_number
            AND b.service_date < a.service_date) AS prior_max_mileage
  FROM r a
)
SELECT * FROM p WHERE mileage < prior_max_mileage"""

TECHNICIAN_DEALER_MISMATCH_SQL = """
SELECT s.technician_id, t.current_dealer_id, s.service_dealer_id, COUNT(*) AS service_rows,
       CAST(SUM(s.service_amount) AS DECIMAL(20,2)) AS amount
FROM service s JOIN technicians t ON t.technician_id = s.technician_id
WHERE s.service_dealer_id IS NOT NULL
  AND (t.current_dealer_id IS NULL OR t.current_dealer_id <> s.service_dealer_id)
GROUP BY 1, 2, 3"""
