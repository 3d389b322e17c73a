"""Service records checked against the declared key, references and text lengths, and split by the result.

Each service id is judged as a whole. The rows that break no rule are loaded once each, and all rows of the
other ids go to a quarantine table with their problems. Both tables are published together, so no reader sees a
record in neither or in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.operators.quality import DECLARED_LENGTHS
from servicebay.session import materialize
from servicebay.sources import versioned

# Problem codes in the order in which they are listed, with the reference that each of three stands for.
REFERENCES = {
    "CHASSIS": ("chassis_number", "vehicles", "chassis_number"),
    "DEALER": ("service_dealer_id", "dealers", "dealer_id"),
    "TECHNICIAN": ("technician_id", "technicians", "technician_id"),
}
PROBLEMS = ("KEY", *REFERENCES, "LENGTH")


def judge_records(service: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``service_id, accepted, problems, source_rows``: one row per service id.

    ``parents`` holds ``vehicles``, ``dealers`` and ``technicians``. NULL references and texts break no rule. Rows
    of an id are compared by a digest of all columns, so only narrow rows are joined and grouped.
    """
    limits = [(column, n) for table, column, n in DECLARED_LENGTHS if table == "service"]
    too_long = F.greatest(*[F.coalesce(F.length(column) > n, F.lit(False)) for column, n in limits])
    # A JSON object leaves out NULL fields, so it tells a NULL from any value and from a NULL elsewhere.
    digest = F.sha2(F.to_json(F.struct(*service.columns)), 256)
    rows = service.select("service_id", *[column for column, _, _ in REFERENCES.values()], too_long.alias("LENGTH"), digest.alias("digest"))
    for code, (column, parent, key) in REFERENCES.items():
        known = parents[parent].select(F.col(key).alias(column), F.lit(True).alias("known")).filter(F.col(column).isNotNull()).distinct()
        rows = rows.join(known, column, "left").withColumn(code, F.col(column).isNotNull() & F.col("known").isNull()).drop("known")
    judged = rows.groupBy("service_id").agg(
        (F.min("digest") != F.max("digest")).alias("KEY"), *[F.max(code).alias(code) for code in PROBLEMS[1:]], F.count(F.lit(1)).alias("source_rows")
    )
    problems = F.concat_ws(",", *[F.when(F.col(code), code) for code in PROBLEMS])
    return judged.select("service_id", (problems == "").alias("accepted"), F.when(problems != "", problems).alias("problems"), "source_rows")


def load_checked(spark: SparkSession, service: DataFrame, parents: dict[str, DataFrame], base: str) -> DataFrame:
    """Publish the accepted records as ``service`` and all others as ``service_quarantine`` at ``base``; returns the verdicts.

    Only ids with a problem or repeated rows need a second look, and they are few. All other records are
    written as they are read.
    """
    verdicts = materialize(judge_records(service, parents))
    special = verdicts.filter(~F.col("accepted") | (F.col("source_rows") > 1)).withColumnRenamed("service_id", "_id")

    def among(ids: DataFrame, how: str) -> DataFrame:
        return service.join(ids, service["service_id"].eqNullSafe(ids["_id"]), how)

    repeated = among(special.filter("accepted"), "left_semi").dropDuplicates(["service_id"])
    rejected = among(special.filter("not accepted").select("_id", "problems"), "inner").select(*service.columns, "problems")
    versioned.publish(
        spark, base, {"service": among(special, "left_anti").unionByName(repeated), "service_quarantine": rejected, "service_verdicts": verdicts}
    )
    return versioned.read_current(spark, base, "service_verdicts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

SERVICE_VERDICTS_SQL = """WITH judged AS (
SELECT service_id, COUNT(*) AS source_rows,
  COUNT(DISTINCT CAST(s AS VARCHAR)) > 1 AS k,
  bool_or(chassis_number IS NOT NULL AND chassis_number NOT IN (SELECT chassis_number FROM vehicles WHERE chassis_number IS NOT NULL)) AS c,
  bool_or(service_dealer_id IS NOT NULL AND service_dealer_id NOT IN (SELECT dealer_id FROM dealers WHERE dealer_id IS NOT NULL)) AS d,
  bool_or(technician_id IS NOT NULL AND technician_id NOT IN (SELECT technician_id FROM technicians WHERE technician_id IS NOT NULL)) AS t,
  bool_or({long}) AS l
FROM service s GROUP BY service_id),
named AS (SELECT service_id, source_rows, concat_ws(',', CASE WHEN k THEN 'KEY' END, CASE WHEN c THEN 'CHASSIS' END,
  CASE WHEN d THEN 'DEALER' END, CASE WHEN t THEN 'TECHNICIAN' END, CASE WHEN l THEN 'LENGTH' END) AS p FROM judged)
SELECT service_id, p = '' AS accepted, NULLIF(p, '') AS problems, source_rows FROM named""".format(
    long=" OR ".join(f"COALESCE(length({column}) > {n}, FALSE)" for table, column, n in DECLARED_LENGTHS if table == "service")
)
