"""Series, calendar, quality and surge jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.values import annualized_return as annualized
from sparkbars.operators import calendars, quality, series, surge_model, surges
from sparkbars.operators.asof import last_value_asof
from sparkbars.operators.decimals import decimal_prices
from sparkbars.plans.strategy_jobs import load_clean_bars
from sparkbars.session import job_folder
from sparkbars.sources import listings
from sparkbars.sources.sinks import export_json_lines
from sparkbars.sources.tables import load_table, replace_stage

BENCHMARK = surges.BENCHMARK


def price_range(spark: SparkSession, tables_dir: str, tickers: list[str] | None = None,
                start: int = series.YEAR_2015_START, end: int = series.YEAR_2015_END) -> DataFrame:
    """Bars of the chosen tickers (default all) in [start, end), default the year 2015."""
    return series.price_range(load_clean_bars(spark, tables_dir), tickers, start, end)


def ticker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.ticker_summary(load_clean_bars(spark, tables_dir))


def resample_bars(spark: SparkSession, tables_dir: str, freq: str = "weekly") -> DataFrame:
    return series.resample_bars(load_clean_bars(spark, tables_dir), freq)


def intraday_to_daily_bars(spark: SparkSession, tables_dir: str, ticker: str = BENCHMARK) -> DataFrame:
    """The benchmark's intraday ticks as one daily bar per trading day."""
    bars = load_clean_bars(spark, tables_dir).where(F.col("ticker") == F.lit(ticker))
    return series.resample_bars(bars, "daily")


def bar_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.bar_offsets(load_clean_bars(spark, tables_dir))


def daily_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_log_returns(load_clean_bars(spark, tables_dir))


def decimal_price_migration(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Clean bars with prices as exact decimals and an exact average of close, written as the decimal price table."""
    prices = decimal_prices(load_clean_bars(spark, tables_dir), days)
    return replace_stage(prices, f"{job_folder(spark, tables_dir, 'decimal_price_migration')}/decimal_prices", ["ticker", "datum"])


def rescale_series(spark: SparkSession, tables_dir: str, width: int = 800, height: int = 600) -> DataFrame:
    return series.rescale_series(load_clean_bars(spark, tables_dir), width, height)


def chart_series_export(spark: SparkSession, tables_dir: str, width: int = 800, height: int = 600) -> DataFrame:
    """Rescaled chart points written as JSON lines [ticker, datum, x, y]; returns the lines."""
    points = series.rescale_series(load_clean_bars(spark, tables_dir), width, height)
    path = f"{job_folder(spark, tables_dir, 'chart_series_export')}/points_json"
    return export_json_lines(points.select("ticker", "datum", "x", "y"), path)


def annualized_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual return of each ticker's buy-and-hold period, from its start and end close and seconds."""
    periods = series.buy_and_hold_returns(load_clean_bars(spark, tables_dir))
    return periods.select(
        "ticker", annualized(F.col("start_close"), F.col("end_close"), F.col("seconds")).alias("annual_return"))


def benchmark_relative_return(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Each ticker's log return over its own period against the benchmark's over the same period."""
    clean = load_clean_bars(spark, tables_dir)
    ends = series.buy_and_hold_ends(clean).where(F.col("ticker") != F.lit(benchmark))
    bench = clean.where((F.col("ticker") == F.lit(benchmark)) & F.col("close").isNotNull()) \
        .select("datum", F.col("close").alias("value"))
    points = ends.select(F.col("start_datum").alias("datum")).unionByName(ends.select(F.col("end_datum").alias("datum")))
    found = last_value_asof(points, bench)
    at_start = found.select(F.col("datum").alias("start_datum"), F.col("value").alias("_b0"))
    at_end = found.select(F.col("datum").alias("end_datum"), F.col("value").alias("_b1"))
    joined = ends.join(at_start, "start_datum", "left").join(at_end, "end_datum", "left")
    ticker_ret = F.ln(F.col("end_close").cast("double")) - F.ln(F.col("start_close").cast("double"))
    bench_ret = F.ln(F.col("_b1").cast("double")) - F.ln(F.col("_b0").cast("double"))
    return joined.select(
        "ticker", ticker_ret.alias("ticker_return"), bench_ret.alias("bench_return"),
        (ticker_ret - bench_ret).alias("excess"),
    )


def trading_calendar(spark: SparkSession, tables_dir: str, anchor: int = calendars.DEFAULT_ANCHOR) -> DataFrame:
    """Trading dates of all tickers numbered around the anchor (stored as the calendar table)."""
    cal = calendars.trading_calendar(load_clean_bars(spark, tables_dir), anchor)
    return replace_stage(cal, f"{job_folder(spark, tables_dir, 'trading_calendar')}/calendar", ["datum"])


def calendar_bounds(spark: SparkSession, tables_dir: str, anchor: int = calendars.DEFAULT_ANCHOR) -> DataFrame:
    cal = calendars.trading_calendar(load_clean_bars(spark, tables_dir), anchor)
    return calendars.calendar_bounds(cal, anchor)


def trading_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean_bars(spark, tables_dir)
    return calendars.trading_day_gaps(clean, calendars.trading_calendar(clean))


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault counts per ticker over the stored bars (stored as the quality table)."""
    report = quality.bar_quality_report(load_table(spark, tables_dir, "price_bars"))
    return replace_stage(report, f"{job_folder(spark, tables_dir, 'bar_quality_report')}/quality", ["ticker"])


def late_bar_report(spark: SparkSession, tables_dir: str,
                    lag_seconds: int = quality.DEFAULT_LATE_SECONDS) -> DataFrame:
    return quality.late_bar_report(load_table(spark, tables_dir, "price_bars"), lag_seconds)


def distinct_bar_times_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_bar_times_approx(load_table(spark, tables_dir, "price_bars"))


def refresh_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored clean-bar table in full and return what is read back."""
    path = f"{job_folder(spark, tables_dir, 'refresh_table')}/clean_bars"
    return replace_stage(load_clean_bars(spark, tables_dir), path, ["ticker", "datum"])


def surge_events(spark: SparkSession, tables_dir: str, factor: float = 5.0, window: int = 250) -> DataFrame:
    """Tickers whose close rose ``factor``-fold within ``window`` bars (stored as the surge list)."""
    found = surges.surge_events(load_clean_bars(spark, tables_dir), factor, window)
    return replace_stage(found, f"{job_folder(spark, tables_dir, 'surge_events')}/surges", ["ticker"])


def surge_predictor(spark: SparkSession, tables_dir: str, share: float = 0.7) -> DataFrame:
    """Held-out score of a model that tells from a bar's recent history whether a fivefold surge
    starts there; trained on the earlier ``share`` of bars, tested on the later ones.

    The feature table is stored first so the fitting passes read it instead of recomputing the
    windows, and a lost executor does not send them back to the raw bars.
    """
    folder = job_folder(spark, tables_dir, "surge_predictor")
    universe = listings.read_ticker_list(load_table(spark, tables_dir, "listings"))
    clean = load_clean_bars(spark, tables_dir).select("ticker", "datum", "close", "volume").persist()  # numbered in two passes
    features = replace_stage(surge_model.surge_features(clean, universe), f"{folder}/features")
    clean.unpersist()
    return surge_model.surge_predictor_report(features, share)


def surge_context_window(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Each surged share and the benchmark around the surge, scaled to their first close."""
    clean = load_clean_bars(spark, tables_dir)
    found = surges.surge_events(clean)
    found = replace_stage(found, f"{job_folder(spark, tables_dir, 'surge_context_window')}/surges", ["ticker"])
    shown = found.select("ticker").union(spark.createDataFrame([(BENCHMARK,)], "ticker string"))
    daily = series.resample_bars(clean.join(shown, "ticker", "left_semi"), "daily")
    return surges.surge_context_window(found, clean, daily, calendars.trading_calendar(clean), days)


def surge_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets shares at the start of a surge apart from shares that never surged."""
    clean = load_clean_bars(spark, tables_dir)
    found = replace_stage(surges.surge_events(clean), f"{job_folder(spark, tables_dir, 'surge_characteristics')}/surges", ["ticker"])
    return surges.surge_characteristics(clean, found)


def sector_buy_and_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy-and-hold annual returns summarised per listed sector (count, mean, exact median)."""
    from sparkbars.sources.listings import read_ticker_list

    hold = series.buy_and_hold_returns(load_clean_bars(spark, tables_dir))
    listed = read_ticker_list(load_table(spark, tables_dir, "listings"))
    joined = hold.join(listed.select(F.col("symbol").alias("ticker"), "sector"), "ticker")
    return joined.groupBy("sector").agg(
        F.count("annual_return").alias("tickers"),
        F.avg("annual_return").alias("mean_return"),
        F.median("annual_return").alias("median_return"),
    )


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols and priced tickers side by side, with the clean bar count of each."""
    from sparkbars.sources.listings import read_ticker_list

    listed = read_ticker_list(load_table(spark, tables_dir, "listings")) \
        .select(F.col("symbol").alias("ticker"), F.lit(True).alias("listed"))
    priced = load_clean_bars(spark, tables_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("num_bars")) \
        .withColumn("priced", F.lit(True))
    both = listed.join(priced, "ticker", "full")
    return both.select(
        "ticker",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("priced", F.lit(False)).alias("priced"),
        F.coalesce("num_bars", F.lit(0)).cast("long").alias("num_bars"),
    )

