"""Writes the files present in an upload log into a stage folder for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from servicebay.sources.stage import stage_files
from servicebay.sources.tables import read_table


def write(spark: SparkSession, folder: str, as_of=None) -> str:
    root = tempfile.mkdtemp(prefix="stage-")

    def write_partition(rows):
        for row in rows:
            path = os.path.join(root, row.relative_path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(bytes(row.content))

    stage_files(read_table(spark, folder, "doc_files"), as_of).select("relative_path", "content").foreachPartition(
        write_partition
    )
    return root
