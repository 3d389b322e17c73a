"""Loading the star schema from CSV extracts into typed tables.

Each extract has one header line, comma separators and optional double
quotes; a doubled quote is a literal quote, an empty field is NULL, dates
are ``yyyy-MM-dd``. Fields bind by position to the declared types (header
names are not checked). A malformed record (wrong field count, unparsable
date, integer or decimal, a decimal over 10 digits) fails the load.

Quoted fields may hold line breaks, so a line is not always a record. A line
ends one if the quotes up to there, from the start of the file, are even in
number. One pass counts the quotes of each file split; then every split knows
whether it starts inside a field, and all splits are read at once. Line breaks
in quoted fields are kept as they are.

Over-long strings load
unchanged (the declared lengths are checked by the column-type audit).

The five tables are loaded dimensions first and published together as one
new version of the table set, so a failed load publishes nothing and a
rerun replaces rather than appends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from servicebay.operators import quality
from servicebay.sources import versioned

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Column order and types of the five tables, as the extracts carry them.
STAR_SCHEMAS: dict[str, StructType] = {
    "dealers": _schema(("dealer_id", StringType()), ("dealer_name", StringType()), ("region", StringType())),
    "vehicles": _schema(
        ("chassis_number", StringType()),
        ("model", StringType()),
        ("year", IntegerType()),
        ("engine_type", StringType()),
        ("msrp", MONEY),
        ("reliability_rating", IntegerType()),
    ),
    "technicians": _schema(
        ("technician_id", StringType()),
        ("technician_name", StringType()),
        ("current_dealer_id", StringType()),
        ("hire_date", DateType()),
        ("specialization", StringType()),
        ("certification_level", StringType()),
        ("years_experience", IntegerType()),
        ("performance_rating", IntegerType()),
    ),
    "vehicle_sales": _schema(
        ("chassis_number", StringType()),
        ("sales_dealer_id", StringType()),
        ("sale_date", DateType()),
        ("sale_price", MONEY),
    ),
    "service": _schema(
        ("service_id", LongType()),
        ("chassis_number", StringType()),
        ("service_dealer_id", StringType()),
        ("technician_id", StringType()),
        ("service_date", DateType()),
        ("service_type", StringType()),
        ("service_amount", MONEY),
        ("parts_replaced", StringType()),
        ("technician_notes", StringType()),
        ("fault_code", StringType()),
        ("claim_status", StringType()),
        ("warranty_type", StringType()),
        ("customer_pay", StringType()),
        ("mileage", IntegerType()),
    ),
}
# Dimensions before facts.
LOAD_ORDER = ("dealers", "vehicles", "technicians", "vehicle_sales", "service")


PARSER = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SPLIT = ["file", "start"]
# Whole records, or parts of one that splits cut: then ``place`` orders them, and ``ends`` marks the last.
RECORD_SCHEMA = "record string, file string, place bigint, ends boolean"


def _records(open_at: dict[tuple[str, int], bool]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the lines of file splits to records, given whether each split starts inside a quoted field."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, inside, cut = None, [], False, False

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * 4
            kinds = [pa.string(), pa.string(), pa.int64(), pa.bool_()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["record", "file", "place", "ends"])

        def rest() -> list[tuple]:
            """The record that the last split leaves open. A split's first part stands before its last."""
            return [("\n".join(held), split[0], 2 * split[1] + (not cut), False)] if held else []

        for batch in batches:
            found: list[tuple] = []
            files, starts = batch.column("file"), batch.column("start").to_numpy()
            files = files.dictionary_encode().indices.to_numpy()
            changes = (np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1).tolist()
            for a, b in zip([0, *changes], [*changes, len(batch)], strict=True):
                lines = batch.column("value").slice(a, b - a)
                own = batch.column("file")[a].as_py(), int(starts[a])
                header = own != split and own[1] == 0
                if own != split:
                    found += rest()
                    split, held, inside = own, [], open_at[own]
                    cut = inside
                quotes = inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())
                inside = bool(quotes[-1] % 2)
                ends = np.flatnonzero(quotes % 2 == 0).tolist()
                lines = lines.to_pylist()
                for first, last in zip([0, *(e + 1 for e in ends)], ends, strict=False):
                    record = "\n".join([*held, *lines[first:last + 1]]).removesuffix("\r")
                    held = []
                    if cut:
                        found.append((record, own[0], 2 * own[1], True))
                    elif record and not header:
                        found.append((record, None, None, None))
                    cut = header = False
                held += lines[ends[-1] + 1 if ends else 0:]
            yield rows(found)
        yield rows(rest())

    return join


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV file or folder of files as one text, without header lines.

    The driver holds one entry for each file split. Parts of records that lie across splits, at most two for each
    split, are put together by file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long")
    odd = lines.groupBy(*SPLIT).agg((F.sum(quotes) % 2).alias("odd"))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    open_at = {(r.file, r.start): bool((r.before or 0) % 2) for r in odd.select(*SPLIT, before.alias("before")).collect()}
    records = lines.mapInArrow(_records(open_at), RECORD_SCHEMA)
    ended = F.coalesce(F.sum(F.col("ends").cast("int")).over(Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = records.filter("file is not null").withColumn("nth", ended).groupBy("file", "nth").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "record"))), lambda p: p["record"]), "\n").alias("record")
    )
    return records.filter("file is null").select("record").union(parts.select("record"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV extract (file or folder of files) as a typed DataFrame; malformed records fail."""
    return csv_records(spark, path).select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), PARSER).alias("r")).select("r.*")


def load_table(spark: SparkSession, csv_path: str, name: str, base: str) -> DataFrame:
    """Load one extract into a new published version of table ``name``; returns the stored table."""
    paths = versioned.publish(spark, base, {name: read_csv(spark, csv_path, STAR_SCHEMAS[name])})
    return spark.read.parquet(paths[name])


def load_star_schema(spark: SparkSession, extracts: dict[str, str], base: str) -> dict[str, DataFrame]:
    """Load the five extracts (dimensions first) and publish them as one version.

    ``extracts`` maps table name to its CSV path. Any failing load raises
    before anything is published.
    """
    frames = {name: read_csv(spark, extracts[name], STAR_SCHEMAS[name]) for name in LOAD_ORDER}
    paths = versioned.publish(spark, base, frames)
    return {name: spark.read.parquet(paths[name]) for name in LOAD_ORDER}


def loaded_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of loaded tables, counted from the stored Parquet (every column was parsed)."""
    return quality.row_counts(tables)
