"""What strategies are worth: positions still open, compounded capital, and choices made year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.values import annualized_return

START_CAPITAL = 10_000.0
STRATEGY_KEYS = ["ticker", "days", "multiplier"]


def open_positions(last_signals: DataFrame, clean: DataFrame) -> DataFrame:
    """Strategies whose last signal is a buy, valued at the ticker's latest close.

    ``last_signals`` has each strategy's last signal with the next bar's close. That close is NULL if
    the order is still to be placed, and the revenue then too.
    """
    latest = clean.where("close is not null").groupBy("ticker").agg(
        F.max("datum").alias("last_datum"), F.max_by("close", "datum").alias("last_close"))
    return last_signals.where("action = 'buy'").join(latest, "ticker", "left").select(
        "strategy_id", *STRATEGY_KEYS, F.col("datum").alias("date_buy_signal"), F.col("next_close").alias("price_buy"),
        "last_datum", "last_close",
        (F.col("last_close").cast("double") - F.col("price_buy").cast("double")).alias("open_revenue"))


def compounded_returns(trades: DataFrame, strategies: DataFrame, hold: DataFrame) -> DataFrame:
    """Capital of every strategy when each trade reinvests all of it, and its return a year.

    Trades without both prices are skipped. The year's return counts idle time: it runs over the
    ticker's whole holding period in ``hold`` (``ticker``, ``seconds``, ``annual_return``).
    """
    growth = F.col("price_sell").cast("double") / F.col("price_buy").cast("double")
    used = trades.where("price_buy is not null and price_sell is not null").groupBy("strategy_id").agg(
        F.count(F.lit(1)).alias("trades"), F.product(growth).alias("growth"))
    hold = hold.select("ticker", "seconds", F.col("annual_return").alias("hold_annual_return"))
    capital = F.lit(START_CAPITAL) * F.coalesce("growth", F.lit(1.0))
    return strategies.join(used, "strategy_id", "left").join(hold, "ticker", "left").withColumn("end_capital", capital).select(
        "strategy_id", *STRATEGY_KEYS, F.coalesce("trades", F.lit(0)).cast("long").alias("trades"), "end_capital",
        annualized_return(F.lit(START_CAPITAL), F.col("end_capital"), F.col("seconds")).alias("annual_return"),
        "hold_annual_return")


def yearly_choices(trades: DataFrame, strategies: DataFrame, clean: DataFrame) -> DataFrame:
    """For each ticker and year, the strategy that earned most before that year, and what it earned in it.

    A trade is past once its sale was filled in an earlier year; it belongs to the year of its buy
    signal. Trades are summed by year first, so each past year meets each later one as a single row
    for each strategy, and the work is bounded by the calendar. Ties go to fewer days, then to the
    smaller multiplier.
    """
    year_of = lambda column: F.year(F.timestamp_seconds(column))
    done = trades.where("price_buy is not null and price_sell is not null").join(strategies, "strategy_id").select(
        *STRATEGY_KEYS, year_of("date_buy_signal").alias("year"), F.year(F.to_date("formatted_date_sell")).alias("sold"),
        (F.col("price_sell").cast("double") - F.col("price_buy").cast("double")).alias("revenue"))
    years = clean.select("ticker", year_of("datum").alias("year")).distinct()
    sold = done.groupBy(*STRATEGY_KEYS, "sold").agg(F.sum("revenue").alias("revenue"))
    past = sold.join(years, "ticker").where("sold < year").groupBy("year", *STRATEGY_KEYS).agg(F.sum("revenue").alias("past_revenue"))
    best = past.groupBy("ticker", "year").agg(F.max_by(
        F.struct("days", "multiplier", "past_revenue"), F.struct("past_revenue", -F.col("days"), -F.col("multiplier"))).alias("best"))
    bought = done.groupBy(*STRATEGY_KEYS, "year").agg(F.count(F.lit(1)).alias("trades"), F.sum("revenue").alias("revenue"))
    everyone = bought.groupBy("ticker", "year").agg(F.sum("revenue").alias("total"))
    number = strategies.groupBy("ticker").agg(F.count(F.lit(1)).alias("number"))
    return (
        best.select("ticker", "year", "best.*").join(bought, [*STRATEGY_KEYS, "year"], "left")
        .join(everyone, ["ticker", "year"], "left").join(number, "ticker")
        .select("ticker", "year", "days", "multiplier", "past_revenue", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                (F.coalesce("total", F.lit(0.0)) / F.col("number")).alias("mean_revenue"))
    )
