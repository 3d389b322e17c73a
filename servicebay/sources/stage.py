"""The document stage: a folder of uploaded files, and its upload log.

Two views of the same stage:

* the **upload log** (``doc_files``): one row per file version with
  ``uploaded_at`` and ``removed_at``. :func:`stage_files` resolves it to the
  files present at a point in time (latest version per path, unless that
  version was removed by then);
* the **stage folder**: files at their relative paths. :func:`list_files`
  lists it and :func:`scan_pdfs` reads the PDF files' bytes. Both see every
  file, also empty ones and those whose names start with ``_`` or ``.``, which
  Spark's file sources leave out.

A folder is a local path or a URI that ``pyarrow.fs`` knows (``file``, ``hdfs``,
``s3``, ``gs``).
"""

from __future__ import annotations

import os
import re
from datetime import datetime
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.functions.labels import is_pdf
from servicebay.session import materialize

LISTING_SCHEMA = "relative_path string, size bigint, modified timestamp"
BYTES_PER_TASK = 64 * 1024 * 1024
# Bytes of file contents after which a reading task hands over what it has read.
BYTES_AT_ONCE = 1024 * 1024
# Entries of a folder that a listing task hands over at a time.
ENTRIES_AT_ONCE = 10_000


def stage_files(doc_files: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Files present in the stage at ``as_of`` (default: after the whole log).

    One row per present path with the log's other columns. All of these move
    with the path, so drop or hash ``content`` first where the bytes are not needed.
    """
    rows = doc_files if as_of is None else doc_files.filter(F.col("uploaded_at") <= F.lit(as_of))
    others = [c for c in doc_files.columns if c != "relative_path"]
    latest = rows.groupBy("relative_path").agg(F.max_by(F.struct(*others), "uploaded_at").alias("_v"))
    removed = F.col("_v.removed_at").isNotNull()
    if as_of is not None:
        removed = removed & (F.col("_v.removed_at") <= F.lit(as_of))
    return latest.filter(~removed).select("relative_path", *[F.col(f"_v.{c}").alias(c) for c in others if c != "removed_at"])


def _open(root: str) -> tuple[pafs.FileSystem, str]:
    has_scheme = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root) is not None
    fs, base = pafs.FileSystem.from_uri(root if has_scheme else os.path.abspath(root))
    return fs, base.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and modification time.

    The folders of one level are listed in parallel, then those found in them.
    """

    def list_folders(batches):
        fs, base = _open(root)
        for batch in batches:
            for folder in batch["relative_path"]:
                entries = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                for first in range(0, len(entries), ENTRIES_AT_ONCE):
                    found = [
                        (e.path[len(base) :].lstrip("/"), e.size or 0, e.mtime, e.type == pafs.FileType.Directory)
                        for e in entries[first : first + ENTRIES_AT_ONCE]
                    ]
                    yield pd.DataFrame(found, columns=["relative_path", "size", "modified", "is_folder"])

    tasks = spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([("",)], "relative_path string")
    levels = []
    while not folders.isEmpty():
        entries = folders.repartition(tasks).mapInPandas(list_folders, f"{LISTING_SCHEMA}, is_folder boolean")
        level = materialize(entries)
        levels.append(level.filter(~F.col("is_folder")).drop("is_folder"))
        folders = level.filter("is_folder").select("relative_path")
    return reduce(DataFrame.unionByName, levels)


def scan_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """``relative_path, size, content`` of every non-empty ``.pdf`` file under ``root``.

    Only paths are shuffled; each task then reads about ``BYTES_PER_TASK`` and hands its files over in small batches.
    """

    def read(batches):
        fs, base = _open(root)
        for batch in batches:
            first, held, size = 0, [], 0
            for row, path in enumerate(batch.column("relative_path").to_pylist(), 1):
                with fs.open_input_stream(f"{base}/{path}") as file:
                    held.append(file.read())
                size += len(held[-1])
                if size >= BYTES_AT_ONCE or row == len(batch):
                    done = batch.slice(first, row - first)
                    yield pa.record_batch([*done.columns, pa.array(held, pa.binary())], ["relative_path", "size", "content"])
                    first, held, size = row, [], 0

    files = list_files(spark, root).filter(is_pdf(F.col("relative_path")) & (F.col("size") > 0))
    total = files.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // BYTES_PER_TASK + 1)
    paths = files.select("relative_path", "size").repartition(tasks, "relative_path")
    return paths.mapInArrow(read, "relative_path string, size bigint, content binary")
