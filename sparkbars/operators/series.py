"""Per-ticker series operators: selection, summaries, resampling, offsets and returns.

Per-ticker figures that need a whole series (first and last bar, extremes) are hash aggregates
grouped by ticker, which combine partially inside each task before the shuffle, so a ticker with
a huge number of bars does not land in one task. Their one-row-per-ticker results are joined back
with a size-checked broadcast instead of shuffling the bars.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.values import annualized_return, interpolate, log_return
from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, core_rows, over_chunks
from sparkbars.sources.tables import BAR_COLUMNS


# Default selection window of price_range: the year 2015 in UTC, [start, end).
YEAR_2015_START = 1420070400
YEAR_2015_END = 1451606400


def price_range(clean: DataFrame, tickers: Iterable[str] | None = None,
                start: int = YEAR_2015_START, end: int = YEAR_2015_END) -> DataFrame:
    """Bars of the listed tickers (exact text; all when None) with start <= datum < end.

    Both predicates are on the bar key, so Catalyst pushes them below the de-duplication and
    into the Parquet scan.
    """
    cond = (F.col("datum") >= F.lit(start)) & (F.col("datum") < F.lit(end))
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    return clean.where(cond).select(*BAR_COLUMNS)


def ticker_summary(clean: DataFrame) -> DataFrame:
    """Bar count, first and last datum and their dates per ticker."""
    return clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("num_bars"),
        F.min("datum").alias("first_datum"),
        F.max("datum").alias("last_datum"),
        F.min_by("formatted_date", "datum").alias("first_date"),
        F.max_by("formatted_date", "datum").alias("last_date"),
    )


def buy_and_hold_ends(clean: DataFrame) -> DataFrame:
    """Per ticker, the first and last bar with a close: datums, dates and closes."""
    priced = clean.where(F.col("close").isNotNull())
    ends = priced.groupBy("ticker").agg(
        F.min_by(F.struct("datum", "formatted_date", "close"), "datum").alias("s"),
        F.max_by(F.struct("datum", "formatted_date", "close"), "datum").alias("e"),
    )
    return ends.select(
        "ticker",
        F.col("s.datum").alias("start_datum"), F.col("e.datum").alias("end_datum"),
        F.col("s.formatted_date").alias("start_date"), F.col("e.formatted_date").alias("end_date"),
        F.col("s.close").alias("start_close"), F.col("e.close").alias("end_close"),
    )


def buy_and_hold_returns(clean: DataFrame) -> DataFrame:
    """Annualised return of holding each ticker from its first to its last bar with a close."""
    ends = buy_and_hold_ends(clean)
    seconds = (F.col("end_datum") - F.col("start_datum")).cast("long")
    return ends.select(
        "ticker", "start_date", "end_date", "start_close", "end_close",
        seconds.alias("seconds"),
        annualized_return(F.col("start_close"), F.col("end_close"), seconds).alias("annual_return"),
    )


def resample_bars(clean: DataFrame, freq: str = "weekly") -> DataFrame:
    """Weekly (Monday to Sunday, by ``formatted_date``) or daily bars per ticker.

    A period is stamped with its first bar's datum and date; open is the first bar's, close and
    adjclose the last bar's (NULLs taken as they are), high the greatest, low the least, volume
    the sum.
    """
    if freq == "weekly":
        period = F.trunc(F.to_date("formatted_date"), "week")
    elif freq == "daily":
        period = F.col("formatted_date")
    else:
        raise ValueError(f"freq must be 'weekly' or 'daily', got {freq!r}")
    grouped = clean.groupBy("ticker", period.alias("_period")).agg(
        F.min_by(F.struct("datum", "formatted_date", "open"), "datum").alias("first"),
        F.max_by(F.struct("close", "adjclose"), "datum").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    )
    return grouped.select(
        "ticker",
        F.col("first.datum").alias("datum"),
        "high", "low",
        F.col("first.open").alias("open"),
        F.col("last.close").alias("close"),
        F.col("volume").cast("long").alias("volume"),
        F.col("last.adjclose").alias("adjclose"),
        F.col("first.formatted_date").alias("formatted_date"),
    )


def bar_offsets(clean: DataFrame, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Each bar's number and its neighbours: previous datum, close five bars back, next open/close.

    Runs on chunks of the series with five bars of lookback and one of lookahead, so a long
    series is not held by a single task.
    """
    laid = over_chunks(clean.select("ticker", "datum", "open", "close"), lookback=5, lookahead=1,
                       chunk_bars=chunk_bars)
    w = chunk_order()
    return core_rows(laid.select(
        "ticker", "datum", "_chunk", "_core", "_span",
        F.col("bar_no").cast("int").alias("bar_no"),
        F.lag("datum").over(w).alias("prev_datum"),
        F.lag("close", 5).over(w).alias("close_back_5"),
        F.lead("open").over(w).alias("next_open"),
        F.lead("close").over(w).alias("next_close"),
    ))


def daily_log_returns(clean: DataFrame, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Close-to-close log return against the ticker's previous bar, and the seconds between."""
    laid = over_chunks(clean.select("ticker", "datum", "close"), lookback=1, chunk_bars=chunk_bars)
    w = chunk_order()
    prev_close = F.lag("close").over(w)
    prev_datum = F.lag("datum").over(w)
    return core_rows(laid.select(
        "ticker", "datum", "_chunk", "_core", "_span",
        log_return(prev_close.cast("double"), F.col("close").cast("double")).alias("log_return"),
        (F.col("datum") - prev_datum).cast("long").alias("seconds"),
    ))


def rescale_series(clean: DataFrame, width: int = 800, height: int = 600) -> DataFrame:
    """Every ticker's bars on a common chart grid: time to 0..width, log close to 0..height.

    x truncates toward zero, y is floored; nothing is clamped. A ticker with one time (or one
    price level) gets NULL x (or y). Bounds come from a per-ticker aggregate broadcast back.
    """
    priced = clean.where(F.col("close").isNotNull()).select(
        "ticker", "datum", F.ln(F.col("close").cast("double")).alias("_lnc"))
    bounds = priced.groupBy("ticker").agg(
        F.min("datum").alias("_t0"), F.max("datum").alias("_t1"),
        F.min("_lnc").alias("_l0"), F.max("_lnc").alias("_l1"),
    )
    joined = priced.join(bounds, "ticker")
    y = F.when(
        F.col("_l1") != F.col("_l0"),
        F.floor((F.col("_lnc") - F.col("_l0")) * F.lit(float(height)) / (F.col("_l1") - F.col("_l0"))),
    ).cast("int")
    return joined.select(
        "ticker", "datum",
        interpolate("_t0", "datum", "_t1", "0", str(int(width))).alias("x"),
        y.alias("y"),
    )
