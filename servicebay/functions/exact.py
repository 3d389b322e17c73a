"""Exact decimal arithmetic for shares and ratios.

Money is ``decimal(10,2)`` and sums are ``decimal(20,2)``. A plain decimal
division in Spark keeps only six fractional digits once precision runs out,
and rounding that already-rounded value a second time can move a share
across the 6.00% threshold (5.9949996 -> 5.995000 -> 6.00). The helpers here
round the exact quotient instead: integral division (``div``) of decimals is
exact, so ``round(x)`` half away from zero is
``sign * ((2 * |n| * f + |d|) div (2 * |d|))``.

Each helper has a DuckDB twin used by the SQL oracles of the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(
    num: ColumnOrName,
    den: ColumnOrName,
    *,
    factor: int = 1,
    scale: int = 2,
    precision: int = 20,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    Exact for decimal and integer inputs. NULL when ``den`` is 0 or NULL, or
    when the result does not fit ``decimal(precision, scale)``.
    """
    n, d = _col(num), _col(den)
    unit = 10**scale
    magnitude = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * factor * unit) + F.abs(d),
        F.abs(d) * F.lit(2),
    )
    sign = (F.signum(n) * F.signum(d)).cast("long")
    value = (sign * magnitude).cast(DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.try_cast(DecimalType(precision, scale)))


def rounded_percent(num: ColumnOrName, den: ColumnOrName, *, precision: int = 10) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places, exactly."""
    return rounded_quotient(num, den, factor=100, scale=2, precision=precision)


def rounded_quotient_sql(num: str, den: str, *, factor: int = 1, scale: int = 2, precision: int = 20) -> str:
    """DuckDB twin of :func:`rounded_quotient` for inputs with at most 2 decimals."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    unit = 10**scale
    q = f"((abs({n}) * {2 * factor * unit} + abs({d})) // (2 * abs({d})))"
    signed = f"sign({n}) * sign({d}) * {q}"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"TRY_CAST({_scaled_sql(signed, scale)} AS DECIMAL({precision},{scale})) END)"
    )


def _scaled_sql(integer_expr: str, scale: int) -> str:
    """An integer count of 10**-scale units as an exact DuckDB decimal."""
    return f"(CAST({integer_expr} AS DECIMAL(38,0)) * CAST('1e-{scale}' AS DECIMAL(18,{scale})))"


def rounded_percent_sql(num: str, den: str, *, precision: int = 10) -> str:
    """DuckDB twin of :func:`rounded_percent`."""
    return rounded_quotient_sql(num, den, factor=100, scale=2, precision=precision)
