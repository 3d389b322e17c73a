"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``dealers.parquet``,
``service.parquet`` ...). Reads are lazy; Catalyst prunes columns and pushes
filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.session import table_path

STAR_TABLES = ("dealers", "vehicles", "technicians", "vehicle_sales", "service")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Several stored tables of ``root`` by name."""
    return {name: read_table(spark, root, name) for name in names}
