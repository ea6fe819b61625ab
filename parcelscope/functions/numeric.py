"""Rounding, exact money sums and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs are summed as decimals so that a total does not depend on how rows were
# partitioned; the result is cast back to double.
SUM_DECIMAL = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rint_round(c, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals: rint(x * 10^p) / 10^p."""
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def exact_sum(c) -> Column:
    """Sum of a double column through a wide decimal; null when every value is null."""
    return F.sum(_col(c).cast(SUM_DECIMAL)).cast("double")


def exact_sum0(c) -> Column:
    """As ``exact_sum`` but 0.0 over no values."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c) -> Column:
    """Mean of the non-null values of a double column; null over none."""
    return safe_div(exact_sum(c), F.count(_col(c)))


def safe_div(num, den) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """num / den * 100, null when den is 0."""
    return safe_div(num, den) * F.lit(100.0)


def sql_exact_sum(expr: str) -> str:
    """DuckDB SQL for ``exact_sum``: a sum through DECIMAL(38,10), as a double."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


def sql_rint(expr: str, places: int = 0) -> str:
    """DuckDB SQL for ``rint_round``: half to even at ``places`` decimals."""
    if places == 0:
        return f"round_even({expr}, 0)"
    scale = float(10 ** places)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"
