"""Column expressions for price values and returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_YEAR = 365.25 * 86400  # the year used to annualise returns
SECONDS_PER_DAY = 86400


def trusted_price(col: Column | str) -> Column:
    """The price when it is finite and positive, else NULL.

    NaN sorts above every number in Spark, so ``c < inf`` rejects both NaN and infinity.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c > 0) & (c < F.lit(float("inf"))), c)


def log_return(start: Column, end: Column) -> Column:
    """ln(end) - ln(start); NULL when either is NULL or not positive."""
    return F.when((start > 0) & (end > 0), F.ln(end) - F.ln(start))


def annualized_return(start: Column, end: Column, seconds: Column) -> Column:
    """exp((ln end - ln start) / seconds * year) - 1, NULL on a zero or NULL duration or bad price.

    A holding of one year that doubles gives exactly 1; one that keeps its value gives 0.
    """
    growth = log_return(start.cast("double"), end.cast("double"))
    secs = seconds.cast("double")
    # Same order of operations as the formula: / seconds * 365.25 * 86400.
    per_year = growth / secs * F.lit(365.25) * F.lit(86400.0)
    return F.when(secs != 0, F.exp(per_year) - F.lit(1.0))


def interpolate(x0: str, x: str, x1: str, y0: str, y1: str) -> Column:
    """Integer interpolation y0 + (y1 - y0) * (x - x0) / (x1 - x0), truncated toward zero.

    Arguments are SQL expressions. No clamping; a zero divisor gives NULL instead of failing.
    ``div`` is integral division, which truncates toward zero like the formula requires.
    """
    return F.expr(
        f"CASE WHEN CAST(({x1}) - ({x0}) AS BIGINT) <> 0 THEN CAST(CAST({y0} AS BIGINT) + "
        f"CAST(({y1}) - ({y0}) AS BIGINT) * CAST(({x}) - ({x0}) AS BIGINT) "
        f"div CAST(({x1}) - ({x0}) AS BIGINT) AS INT) END"
    )
