"""Session-level helpers: the shared working folder and table paths.

Jobs that materialise intermediate tables (raw text, chunks, the search
index, stream state) write them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
only a ``local[...]`` session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables, read from the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="servicebay-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write tables"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared root for one table."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared folder and cut its lineage.

    For intermediates that a plan reads several times: without it each
    reader re-runs the scans and shuffles that produced them.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
