"""Built-in text expressions shared by the jobs.

All of them compile to JVM expressions (regular expressions, ``split``,
higher-order array functions), so they stay inside whole-stage code
generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A diagnostic trouble code: a letter and four hexadecimal characters (P0420, U0100).
FAULT_CODE_PATTERN = r"[A-Z][0-9A-F]{4}"
# Separators of the parts_replaced list: comma or semicolon.
PARTS_SEPARATOR = r"[,;]"


def tokens(text: Column) -> Column:
    """The tokens of ``text``: letter/digit runs of its lower-cased form."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def fault_codes(fault_code: Column) -> Column:
    """Distinct diagnostic codes found in a raw fault_code value, upper-cased.

    ``'p0420 '`` gives ``[P0420]`` and ``'P0401 / P0171'`` gives two codes.
    """
    found = F.regexp_extract_all(F.upper(fault_code), F.lit(FAULT_CODE_PATTERN), 0)
    return F.array_distinct(found)


def part_names(parts_replaced: Column) -> Column:
    """Part names of a parts_replaced list: split at ',' or ';', spaces trimmed, empties dropped."""
    pieces = F.transform(F.split(parts_replaced, PARTS_SEPARATOR), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: F.length(p) > 0)


def month_start(date: Column) -> Column:
    """First day of the calendar month of ``date``."""
    return F.trunc(date, "month")
