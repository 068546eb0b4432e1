"""Surges: shares whose close multiplied within a window of bars, and the series around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, core_rows, forward_extreme, over_chunks

BENCHMARK = "^BMI"  # ticker of the benchmark index


def surge_events(clean: DataFrame, factor: float = 5.0, window: int = 250,
                 benchmark: str = BENCHMARK, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """(ticker, start_datum, peak_datum, ratio) for every ticker whose close rose ``factor``-fold
    within ``window`` bars.

    Bar i starts a surge when the greatest close of bars i+1 .. i+window reaches factor x close_i.
    The earliest such bar is the start; the peak is the highest close within the window after it
    (earliest on ties). Bars are numbered and cut into chunks with ``window`` bars of lookahead, so
    a long series spreads over many tasks, and the greatest close ahead is built by doubling
    (log2(window) lead steps) instead of re-aggregating a sliding frame per bar. Only one row per
    ticker (the start) is joined back to find the peak, so the search emits no pairs of bars.
    """
    bars = clean.where(F.col("close").isNotNull() & (F.col("ticker") != F.lit(benchmark))) \
        .select("ticker", "datum", "close")
    laid = over_chunks(bars, lookback=0, lookahead=window, chunk_bars=chunk_bars)
    numbered = core_rows(forward_extreme(laid, "close", window, F.greatest, "_ahead_max"))
    starts = numbered.where(
        F.col("_ahead_max").cast("double") >= F.lit(float(factor)) * F.col("close").cast("double")
    ).groupBy("ticker").agg(
        F.min_by(F.struct("bar_no", "datum", "close"), "bar_no").alias("s")
    ).select("ticker", F.col("s.bar_no").alias("_start_no"), F.col("s.datum").alias("start_datum"),
             F.col("s.close").alias("_start_close"))
    after = numbered.join(starts, "ticker").where(
        (F.col("bar_no") > F.col("_start_no")) & (F.col("bar_no") <= F.col("_start_no") + F.lit(window))
    )
    peaks = after.groupBy("ticker", "start_datum", "_start_close").agg(
        F.max(F.struct(F.col("close"), (-F.col("datum")).alias("_neg_datum"))).alias("p")
    )
    return peaks.select(
        "ticker", "start_datum",
        (-F.col("p._neg_datum")).cast("long").alias("peak_datum"),
        (F.col("p.close").cast("double") / F.col("_start_close").cast("double")).alias("ratio"),
    )


#: Bars before a bar that its traits look back on.
HISTORY = 60
TRAITS = ["ln_close", "return_60", "volatility_60", "volume_ratio"]


def surge_characteristics(clean: DataFrame, surges: DataFrame, benchmark: str = BENCHMARK,
                          chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """How bars at the start of a surge differ from all bars of tickers that never surged; one row per trait.

    Traits are the log close, its change over 60 bars, the deviation of the last 60 log returns and the volume against
    its mean over the 60 bars before. ``difference`` is that of the group means in standard deviations of the others.
    """
    bars = clean.where(F.col("close").isNotNull() & (F.col("ticker") != F.lit(benchmark))).select("ticker", "datum", "close", "volume")
    laid = over_chunks(bars, lookback=HISTORY + 1, chunk_bars=chunk_bars).withColumn("ln_close", F.ln(F.col("close").cast("double")))
    order = chunk_order()
    usual = F.avg("volume").over(order.rowsBetween(-HISTORY, -1))
    laid = laid.withColumn("_return", F.col("ln_close") - F.lag("ln_close").over(order)).withColumns({
        "return_60": F.col("ln_close") - F.lag("ln_close", HISTORY).over(order),
        "volatility_60": F.stddev_samp("_return").over(order.rowsBetween(1 - HISTORY, 0)),
        "volume_ratio": F.try_divide(F.col("volume").cast("double"), usual)})
    traits = core_rows(laid).where(F.col("bar_no") > HISTORY)
    grouped = traits.join(surges.select("ticker", "start_datum"), "ticker", "left")
    surging, other = F.col("datum") == F.col("start_datum"), F.col("start_datum").isNull()
    measured = grouped.agg(*[
        F.struct(F.lit(trait).alias("trait"), F.count(F.when(surging, F.col(trait))).alias("surge_bars"), F.avg(F.when(surging, F.col(trait))).alias("surge_mean"),
                 F.count(F.when(other, F.col(trait))).alias("other_bars"), F.avg(F.when(other, F.col(trait))).alias("other_mean"),
                 F.stddev_samp(F.when(other, F.col(trait))).alias("_spread")).alias(trait)
        for trait in TRAITS])
    return measured.select(F.inline(F.array(*TRAITS))).withColumn(
        "difference", F.try_divide(F.col("surge_mean") - F.col("other_mean"), F.col("_spread"))).drop("_spread")


def surge_context_window(surges: DataFrame, clean: DataFrame, daily: DataFrame, calendar: DataFrame,
                         days: int = 60, share_label: str = "share", benchmark: str = BENCHMARK) -> DataFrame:
    """The ``daily`` bars of the surged share and of the benchmark from ``days`` trading days
    before the surge began to ``days`` after its peak, each scaled by its first close there.

    Each surge's range of trading-day numbers is expanded into rows (bounded by the window
    length) and equi-joined to the calendar and the series; no range join or cross product.
    """
    cal = calendar.select("formatted_date", "datum", "day_index")
    day_of = cal.select(F.col("formatted_date").alias("_d"), F.col("day_index").alias("_i"))
    dates = clean.select("ticker", "datum", "formatted_date")
    marks = surges.select("ticker", "start_datum", "peak_datum")
    start_dates = dates.join(marks, (dates.ticker == marks.ticker) & (dates.datum == marks.start_datum)) \
        .select(marks.ticker, F.col("formatted_date").alias("_start_date"))
    peak_dates = dates.join(marks, (dates.ticker == marks.ticker) & (dates.datum == marks.peak_datum)) \
        .select(marks.ticker, F.col("formatted_date").alias("_peak_date"))
    bounds = (
        start_dates.join(peak_dates, "ticker")
        .join(day_of.withColumnRenamed("_d", "_start_date").withColumnRenamed("_i", "_lo"), "_start_date")
        .join(day_of.withColumnRenamed("_d", "_peak_date").withColumnRenamed("_i", "_hi"), "_peak_date")
        .select("ticker", (F.col("_lo") - days).alias("_lo"), (F.col("_hi") + days).alias("_hi"))
    )
    span = bounds.select("ticker", F.explode(F.sequence("_lo", "_hi")).alias("day_index"))
    span = span.join(cal.select("formatted_date", "day_index"), "day_index")

    share = daily.select("ticker", "formatted_date", "close").join(span.select("ticker", "formatted_date"),
                                                                    ["ticker", "formatted_date"])
    share = share.withColumn("series", F.lit(share_label))
    bench = daily.where(F.col("ticker") == F.lit(benchmark)).select("formatted_date", "close").join(span.select("ticker", "formatted_date"),
                                                                   "formatted_date")
    bench = bench.withColumn("series", F.lit("benchmark"))
    rows = share.unionByName(bench.select("ticker", "formatted_date", "close", "series"))
    first = Window.partitionBy("ticker", "series").orderBy("formatted_date") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first("close", ignorenulls=True).over(first)
    return rows.select(
        "ticker", "series", "formatted_date", "close",
        F.try_divide(F.col("close").cast("double"), base.cast("double")).alias("rel"),
    )
