"""Filling paired signals at the next bar's close, and per-trade measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.values import annualized_return, log_return
from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, core_rows, over_chunks

TRADE_COLUMNS = [
    "strategy_id", "date_buy_signal", "price_buy", "formatted_date_buy",
    "date_sell_signal", "price_sell", "formatted_date_sell",
]


def with_next_bar(clean: DataFrame, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """(ticker, datum, next_close, next_date): each bar with the close and date of the bar after.

    This turns the forward as-of lookup of a fill into an equi-join on the signal's own bar. The
    series runs in chunks with one bar of lookahead, so a long series is not held by one task.
    """
    laid = over_chunks(clean.select("ticker", "datum", "close", "formatted_date"), lookback=0,
                       lookahead=1, chunk_bars=chunk_bars)
    order = chunk_order()
    return core_rows(laid.select(
        "ticker", "datum", "_chunk", "_core", "_span",
        F.lead("close").over(order).alias("next_close"),
        F.lead("formatted_date").over(order).alias("next_date"),
    ))


def fill_trades(pairs: DataFrame, strategies: DataFrame, clean: DataFrame) -> DataFrame:
    """Price both legs of every pair at the close of the ticker's next clean bar.

    Never ``open`` or ``adjclose``. A leg with no later bar keeps the trade with a NULL price and
    date; a later bar with a NULL close gives a NULL price.
    """
    nxt = with_next_bar(clean)
    buy = nxt.select(
        "ticker", F.col("datum").alias("date_buy_signal"),
        F.col("next_close").alias("price_buy"), F.col("next_date").alias("formatted_date_buy"),
    )
    sell = nxt.select(
        "ticker", F.col("datum").alias("date_sell_signal"),
        F.col("next_close").alias("price_sell"), F.col("next_date").alias("formatted_date_sell"),
    )
    legs = pairs.join(strategies.select("strategy_id", "ticker"), "strategy_id")
    return (
        legs.join(buy, ["ticker", "date_buy_signal"], "left")
        .join(sell, ["ticker", "date_sell_signal"], "left")
        .select(*TRADE_COLUMNS)
    )


def trade_metrics(trades: DataFrame) -> DataFrame:
    """Outcome, price difference, log return and hold seconds of every trade."""
    b, s = F.col("price_buy"), F.col("price_sell")
    return trades.select(
        "strategy_id", "date_buy_signal",
        F.when(s > b, "win").when(s < b, "loss").when(s == b, "flat").alias("outcome"),
        (s - b).cast("double").alias("diff"),
        log_return(b.cast("double"), s.cast("double")).alias("log_return"),
        (F.col("date_sell_signal") - F.col("date_buy_signal")).cast("long").alias("hold_seconds"),
    )


def trade_annualized_returns(trades: DataFrame) -> DataFrame:
    """Annualised return of each trade from buy fill to sell fill over the signal-to-signal time."""
    seconds = (F.col("date_sell_signal") - F.col("date_buy_signal")).cast("long")
    return trades.select(
        "strategy_id", "date_buy_signal", seconds.alias("seconds"),
        annualized_return(F.col("price_buy"), F.col("price_sell"), seconds).alias("annual_return"),
    )
