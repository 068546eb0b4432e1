"""Positions of price against its average, crossover signals and round-trip pairing.

The rules are those of the original backtest, kept on purpose:

* ``above`` means the *average* lies above the scaled close (``ma > close * multiplier``), so a
  strategy buys when the price falls below its average. The comparison is made in 32-bit float
  arithmetic; a tie is false and a NULL input gives NULL.
* A change false -> true is a buy, true -> false a sell; a change from or to NULL, and the first
  bar, give no signal.
* A sell pairs with the active signal directly before it when that is a buy. Leading sells,
  repeated sells and a trailing buy form nothing; of two buys in a row the later one pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strategies never mix, and ticker leads every key so that bars shuffled by ticker once stay
# where they are for every later window.
def strategy_order(with_ticker: bool = True) -> Window:
    """Bars of one strategy in time order, keyed by ticker first when the ticker is at hand."""
    keys = ["ticker", "strategy_id"] if with_ticker else ["strategy_id"]
    return Window.partitionBy(*keys).orderBy("datum")


def above_column(ma: Column, close: Column, multiplier: Column) -> Column:
    """ma > close * multiplier in float arithmetic (NULL stays NULL, a tie is false)."""
    return ma.cast("float") > (close.cast("float") * multiplier.cast("float"))


def crossing_column(above: Column, prev_above: Column) -> Column:
    """The new position where it has changed (true for a buy, false for a sell), else NULL."""
    return F.when(above != prev_above, above)


def action_of(crossing: Column) -> Column:
    """'buy' or 'sell' for a crossing, NULL where there is none."""
    return F.when(crossing, F.lit("buy")).when(~crossing, F.lit("sell"))


def action_column(above: Column, prev_above: Column) -> Column:
    return action_of(crossing_column(above, prev_above))


def ma_position(strategies: DataFrame, averages: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per strategy and bar of its ticker, from stored strategies, averages and bars."""
    bars = clean.select("ticker", "datum", "close")
    joined = (
        strategies.join(averages, ["ticker", "days"])
        .join(bars, ["ticker", "datum"])
    )
    return joined.select(
        "strategy_id", "ticker", "datum", "close", "ma",
        above_column(F.col("ma"), F.col("close"), F.col("multiplier")).alias("above"),
    )


def crossover_signals(positions: DataFrame) -> DataFrame:
    """Every strategy and bar with its action ('buy', 'sell' or NULL)."""
    order = strategy_order("ticker" in positions.columns)
    prev = F.lag("above").over(order)
    return positions.select("strategy_id", "datum", action_column(F.col("above"), prev).alias("action"))


def active_signals(signals: DataFrame) -> DataFrame:
    """Only the bars where a strategy signals; runs before pairing, which depends on it."""
    return signals.where(F.col("action").isNotNull())


def pair_trades(active: DataFrame) -> DataFrame:
    """Round trips (strategy_id, date_buy_signal, date_sell_signal) from active signals."""
    order = strategy_order("ticker" in active.columns)
    with_prev = active.select(
        "strategy_id", "datum", "action",
        F.lag("datum").over(order).alias("prev_datum"),
        F.lag("action").over(order).alias("prev_action"),
    )
    return with_prev.where((F.col("action") == "sell") & (F.col("prev_action") == "buy")).select(
        "strategy_id",
        F.col("prev_datum").alias("date_buy_signal"),
        F.col("datum").alias("date_sell_signal"),
    )
