"""Column expressions over 24-value load curves.

All helpers build plain Catalyst expressions (one term per hour where needed) rather
than Python UDFs, so they stay inside generated code. Wide expressions are written
as SQL text and parsed once by Spark: building hundreds of terms as separate Python
``Column`` objects costs one gateway call each and made planning slower than running.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.schema import HOURS

NULL_DOUBLE_SQL = "CAST(NULL AS DOUBLE)"


def double_sql(x: float) -> str:
    """An exact double literal for SQL text (the shortest repr round-trips)."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def nan_to_null(c: Column) -> Column:
    """NaN is a value in Spark (it sorts above every number); readings treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def pack_curve_sql(prefix: str, hours: int = HOURS, clean_nan: bool = True) -> str:
    if clean_nan:
        parts = [f"nanvl(`{prefix}{h}`, {NULL_DOUBLE_SQL})" for h in range(hours)]
    else:
        parts = [f"`{prefix}{h}`" for h in range(hours)]
    return f"array({', '.join(parts)})"


def pack_curve(prefix: str, hours: int = HOURS, clean_nan: bool = True) -> Column:
    """Gather the columns ``<prefix>0..<prefix>23`` into one array, NaN turned into null."""
    return F.expr(pack_curve_sql(prefix, hours, clean_nan))


def cells(curve: Column | str, hours: int = HOURS) -> list[Column]:
    c = F.col(curve) if isinstance(curve, str) else curve
    return [c[h] for h in range(hours)]


def unpack_curve(curve: str, prefix: str, hours: int = HOURS) -> list[Column]:
    return [F.expr(f"`{curve}`[{h}] AS `{prefix}{h}`") for h in range(hours)]


def fill_curve(own: str, fallback: str, hours: int = HOURS) -> Column:
    """Per hour, the own value unless null, else the fallback's value."""
    return F.expr(f"array({', '.join(f'coalesce(`{own}`[{h}], `{fallback}`[{h}])' for h in range(hours))})")


def empty_curve(hours: int = HOURS) -> Column:
    return F.expr(f"array({', '.join([NULL_DOUBLE_SQL] * hours)})")


def count_known(curve: str, hours: int = HOURS) -> Column:
    """Number of non-null values of a curve (0 for a null curve)."""
    terms = " + ".join(f"CASE WHEN `{curve}`[{h}] IS NULL THEN 0 ELSE 1 END" for h in range(hours))
    return F.expr(f"CAST(coalesce({terms}, 0) AS INT)")


def any_null_sql(curve: str) -> str:
    """True when the curve itself or any of its values is null."""
    c = f"`{curve}`"
    return f"({c} IS NULL OR size(array_compact({c})) <> size({c}))"


def any_null(curve: str) -> Column:
    return F.expr(any_null_sql(curve))


def all_zero_sql(curves: Iterable[str], hours: int = HOURS) -> str:
    """One comparison per cell: nearly every row is decided by its first, and no array is built."""
    return f"coalesce({' AND '.join(f'`{c}`[{h}] = 0.0D' for c in curves for h in range(hours))}, false)"


def all_zero(curves: Iterable[str]) -> Column:
    """True only when every cell of every curve is exactly 0 (-0.0 included).

    A null cell (or a null curve) makes the result false, so such rows are kept.
    """
    return F.expr(all_zero_sql(curves))


def sum_cells_sql(curve: str, hours: int = HOURS) -> str:
    return "(" + " + ".join(f"`{curve}`[{h}]" for h in range(hours)) + ")"


def sum_cells(curve: str, hours: int = HOURS) -> Column:
    """Sum of the cells (null when any cell is null)."""
    return F.expr(sum_cells_sql(curve, hours))
