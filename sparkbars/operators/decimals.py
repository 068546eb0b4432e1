"""Prices as exact decimals, and averages of them that lose no digit.

A stored 32-bit float stands for the shortest decimal number that reads back as that float: the
float nearest 23.68 is 23.68, not 23.68000030517578. That number is kept to four places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, core_rows, over_chunks
from sparkbars.sources.tables import PRICE_FIELDS

PRICE_TYPE, AVERAGE_TYPE = "decimal(18,4)", "decimal(22,8)"


def decimal_price(price: Column) -> Column:
    """A float price as a decimal, rounded half up to four places; NULL if it is too large."""
    return price.cast("string").try_cast(PRICE_TYPE)


def exact_mean(units: str, count: str) -> Column:
    """Mean of ``count`` prices whose sum is given in units of 0.0001, rounded half up once, to eight places.

    Whole units and the remainder are divided apart, since a decimal quotient would be rounded twice.
    """
    some = f"greatest({count}, 1)"
    whole = f"CAST(({units} - {units} % {some}) / {some} AS DECIMAL(20, 0)) * 0.0001BD"
    rest = f"((2 * 10000 * CAST({units} % {some} AS BIGINT) + {some}) div (2 * {some})) * 0.00000001BD"
    return F.when(F.col(count) > 0, F.expr(f"CAST({whole} + {rest} AS {AVERAGE_TYPE})"))


def decimal_prices(clean: DataFrame, days: int = 30, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Clean bars with decimal prices and ``ma``, the exact average of close over the last ``days`` + 1 bars.

    The average spans the same bars as ``moving_average`` and is NULL before bar ``days``. It is the
    difference of two running sums of whole numbers, so closes outside its bars leave no trace in it.
    """
    if days <= 0:
        raise ValueError(f"window length must be positive, got {days}")
    prices = clean.select("ticker", "datum", *[decimal_price(F.col(name)).alias(name) for name in PRICE_FIELDS])
    laid = over_chunks(prices, lookback=days + 1, chunk_bars=chunk_bars)
    order = chunk_order()
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = laid.withColumns({
        "_sum": F.coalesce(F.sum((F.col("close") * 10000).cast("decimal(18,0)")).over(running), F.lit(0).cast("decimal(28,0)")),
        "_bars": F.count("close").over(running),
    })
    in_frame = lambda name, zero: F.col(name) - F.coalesce(F.lag(name, days + 1).over(order), zero)
    framed = core_rows(summed.withColumns({
        "_units": in_frame("_sum", F.lit(0).cast("decimal(28,0)")), "_count": in_frame("_bars", F.lit(0))}))
    mean = F.when(F.col("bar_no") >= days, exact_mean("_units", "_count"))
    return framed.select("ticker", "datum", "high", "low", "open", "close", "adjclose", mean.alias("ma"))
