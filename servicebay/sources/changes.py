"""Tables kept current by appending changes.

A table is a folder of Parquet rows with two more columns: the number of the ``change`` that wrote a row, and
whether the row only says that its key is ``deleted``. The rows of a key's latest change are its present ones.
Several tables that change together share a folder and the number of the change. A change counts once its number
stands in the folder's ``complete`` table, so readers see all of an update or nothing, and what a stopped writer
left behind is never read. One writer at a time changes the tables of a folder.

Old rows are kept. To drop them, write what ``read`` returns to a new folder as its first change.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

COMPLETE = "complete"
NUMBER = StructType([StructField("change", LongType())])


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a folder; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def next_change(spark: SparkSession, base: str) -> int:
    """A number larger than that of any complete change, and not used by one that was broken off."""
    last = _stored(spark, f"{base}/{COMPLETE}", NUMBER).agg(F.max("change")).first()[0]
    return max((last or 0) + 1, time.time_ns() // 1000)


def complete(spark: SparkSession, base: str, change: int) -> None:
    """Make everything written as ``change`` visible to readers."""
    spark.createDataFrame([(change,)], NUMBER).coalesce(1).write.mode("append").parquet(f"{base}/{COMPLETE}")


@dataclass
class ChangingTable:
    """The table ``name`` in the folder ``base``. All rows with the same ``key`` values change together."""

    spark: SparkSession
    base: str
    name: str
    schema: StructType
    key: list[str]

    def read(self) -> DataFrame:
        """The present rows, as of the last complete change."""
        stored = StructType([*self.schema.fields, *NUMBER.fields, StructField("deleted", BooleanType())])
        done = _stored(self.spark, f"{self.base}/{COMPLETE}", NUMBER)  # one row for each change
        rows = _stored(self.spark, f"{self.base}/{self.name}", stored).join(F.broadcast(done), "change", "left_semi")
        latest = F.max("change").over(Window.partitionBy(*self.key))
        return rows.withColumn("latest", latest).filter("change = latest and not deleted").select(*self.schema.fieldNames())

    def replace(self, change: int, rows: DataFrame, keys: DataFrame) -> None:
        """Write that from ``change`` on the ``keys`` hold exactly ``rows``; keys without rows are deleted."""
        gone = keys.select(*self.key).distinct().withColumn("deleted", F.lit(True))
        present = rows.select(*self.schema.fieldNames()).withColumn("deleted", F.lit(False))
        both = present.unionByName(gone, allowMissingColumns=True).withColumn("change", F.lit(change).cast("long"))
        both.write.mode("append").parquet(f"{self.base}/{self.name}")
