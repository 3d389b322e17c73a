"""Versioned tables: write a whole new version, then publish it with one append.

A table set lives under a base folder. Each publish writes every table to a
fresh folder and then appends one row per table to a small Parquet log
(``_versions``). Readers take, per table, the path of the highest version
in the log. The log append is a single job commit, so a reader sees either
the old set or the new one, never a half-written table; a failed write
publishes nothing. Reruns add versions; they never append to a table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_versions"
LOG_SCHEMA = "version bigint, table_name string, path string, published_at timestamp"


def _log(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{base}/{LOG}")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, base: str) -> int:
    log = _log(spark, base)
    if log is None:
        return 0
    row = log.agg(F.max("version").alias("v")).first()
    return int(row.v or 0)


def publish(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write ``tables`` as a new version under ``base`` and publish them together."""
    version = latest_version(spark, base) + 1
    tag = uuid.uuid4().hex[:8]
    paths = {}
    for name, df in tables.items():
        path = f"{base}/{name}/v{version:08d}-{tag}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(version, name, path, now) for name, path in paths.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/{LOG}")
    return paths


def current_path(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the published version of table ``name`` (None before the first publish)."""
    log = _log(spark, base)
    if log is None:
        return None
    row = log.filter(F.col("table_name") == name).orderBy(F.desc("version")).select("path").first()
    return row.path if row else None


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = current_path(spark, base, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {base}")
    return spark.read.parquet(path)
