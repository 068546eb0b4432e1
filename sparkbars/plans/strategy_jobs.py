"""Backtest jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Parquet tables (``price_bars``,
``strategy_params``, ...), stores the stages its task calls for under the session's shared stage
folder, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import outcomes, reports, series, signals, trades
from sparkbars.operators.cleaning import clean_price_bars as clean_bars_of
from sparkbars.operators.equity import equity_curve
from sparkbars.operators.grid import strategy_parameters
from sparkbars.operators.indicators import feature_map_of_columns
from sparkbars.operators.indicators import moving_average as moving_average_of
from sparkbars.plans.backtest import REPORT_KEYS, Backtest
from sparkbars.session import job_folder
from sparkbars.sources.sinks import export_json_lines
from sparkbars.sources.tables import load_table, replace_stage


def load_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of the folder's ``price_bars`` (not stored)."""
    return clean_bars_of(load_table(spark, tables_dir, "price_bars"))


def stored_clean_bars(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Clean bars, stored as the job's ``clean_bars`` stage and read back."""
    path = f"{job_folder(spark, tables_dir, job)}/clean_bars"
    return replace_stage(load_clean_bars(spark, tables_dir), path, ["ticker", "datum"])


def _backtest(spark: SparkSession, tables_dir: str, job: str, include_inactive: bool = False,
              bars: DataFrame | None = None) -> Backtest:
    params = strategy_parameters(load_table(spark, tables_dir, "strategy_params"), include_inactive)
    clean = bars if bars is not None else load_clean_bars(spark, tables_dir)
    return Backtest(clean, params, job_folder(spark, tables_dir, job))


def _finish(bt: Backtest, out: DataFrame) -> DataFrame:
    """Outputs read stored stages, so cached intermediate frames can go."""
    bt.release()
    return out


# ---------------------------------------------------------------- whole backtests

def backtest_moving_average_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full backtest of every ticker with the active parameters; one report row per strategy."""
    bt = _backtest(spark, tables_dir, "backtest")
    return _finish(bt, bt.keyed_report())


def multiplier_sweep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest over every distinct parameter pair, active or not."""
    bt = _backtest(spark, tables_dir, "multiplier_sweep", include_inactive=True)
    return _finish(bt, bt.keyed_report())


def weekly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active-strategy backtest on weekly bars resampled from the clean daily history."""
    job = "weekly_backtest"
    weekly = series.resample_bars(load_clean_bars(spark, tables_dir), "weekly")
    weekly = replace_stage(weekly, f"{job_folder(spark, tables_dir, job)}/weekly_bars", ["ticker", "datum"])
    bt = _backtest(spark, tables_dir, job, bars=weekly)
    return _finish(bt, bt.keyed_report())


# ---------------------------------------------------------------- stages on their own

def clean_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars validated and reduced to one trusted bar per ticker and time (stored)."""
    return stored_clean_bars(spark, tables_dir, "clean_price_bars")


def strategy_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "strategy_grid")
    return _finish(bt, bt.strategies())


def moving_average_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "moving_average_sweep")
    return _finish(bt, bt.averages())


def moving_average(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """One average of close (default 30 bars) on every clean bar."""
    return moving_average_of(load_clean_bars(spark, tables_dir), days)


def ma_feature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map per bar from window length to average, made of the columns of the bar's own row."""
    bt = _backtest(spark, tables_dir, "ma_feature_map")
    return _finish(bt, feature_map_of_columns(bt.features(), bt.lengths))


def ma_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the average lies above the scaled close, for every strategy and bar."""
    bt = _backtest(spark, tables_dir, "ma_position")
    return _finish(bt, bt.positions().select("strategy_id", "ticker", "datum", "close", "ma", "above"))


def strategy_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every strategy's bars with its average."""
    bt = _backtest(spark, tables_dir, "strategy_bars")
    return _finish(bt, bt.positions().drop("above"))


def crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "crossover_signals")
    return _finish(bt, bt.signals())


def active_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "active_signals")
    return _finish(bt, signals.active_signals(bt.signals()))


def pair_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "pair_trades")
    return _finish(bt, bt.trades().select("strategy_id", "date_buy_signal", "date_sell_signal"))


def fill_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "fill_trades")
    return _finish(bt, bt.trades())


def strategy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "strategy_report")
    return _finish(bt, bt.report())


def trade_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "trade_metrics")
    return _finish(bt, trades.trade_metrics(bt.trades()))


def trade_annualized_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    bt = _backtest(spark, tables_dir, "trade_annualized_returns")
    return _finish(bt, trades.trade_annualized_returns(bt.trades()))


def strategy_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value scorecard: the report, mean win and loss in price, and the ticker's bar count."""
    bt = _backtest(spark, tables_dir, "strategy_scorecard")
    counts = bt.clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("num_days"))
    return _finish(bt, reports.strategy_scorecard(bt.trades(), bt.strategies(), counts))


def trade_return_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of trade log returns per window length.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks; with the default
    accuracy the rank error stays well inside 1% of the count.
    """
    bt = _backtest(spark, tables_dir, "trade_return_percentiles")
    metrics = trades.trade_metrics(bt.trades()).where(F.col("log_return").isNotNull())
    joined = metrics.join(bt.strategies().select("strategy_id", "days"), "strategy_id")
    out = joined.groupBy("days").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("log_return", [0.05, 0.5, 0.95], accuracy).alias("_p"),
    ).select(
        F.col("days").cast("int"), "n",
        F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p95"),
    )
    return _finish(bt, out)


# ---------------------------------------------------------------- comparisons

def buy_and_hold_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.buy_and_hold_returns(load_clean_bars(spark, tables_dir))


def strategy_vs_buy_and_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each strategy's revenue and hold time beside simply holding its ticker."""
    bt = _backtest(spark, tables_dir, "strategy_vs_buy_and_hold")
    hold = series.buy_and_hold_returns(bt.clean).select(
        "ticker",
        (F.col("end_close") - F.col("start_close")).cast("double").alias("hold_revenue"),
        "annual_return",
    )
    rep = bt.keyed_report()
    out = rep.join(hold, "ticker", "left").select(
        *REPORT_KEYS, "naive_revenue", "total_hold_days", "hold_revenue", "annual_return",
        (F.col("naive_revenue") > F.col("hold_revenue")).alias("beats_hold"),
    )
    return _finish(bt, out)


def best_strategy_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strategy with the greatest one-share revenue per ticker (ties: fewer days, smaller multiplier)."""
    sweep = multiplier_sweep_report(spark, tables_dir).where(F.col("naive_revenue").isNotNull())
    best = sweep.groupBy("ticker").agg(
        F.max_by(
            F.struct("days", "multiplier", "naive_revenue", "total_transactions", "winning"),
            F.struct(F.col("naive_revenue"), -F.col("days"), -F.col("multiplier")),
        ).alias("b")
    )
    return best.select("ticker", "b.days", "b.multiplier", "b.naive_revenue", "b.total_transactions", "b.winning")


def open_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each strategy holds now: last buys that no sale has closed, at the latest close (stored)."""
    job = "open_positions"
    bt = _backtest(spark, tables_dir, job)
    held = outcomes.open_positions(bt.last_signals(), bt.clean)
    return _finish(bt, replace_stage(held, f"{job_folder(spark, tables_dir, job)}/open_positions", ["strategy_id"]))


def strategy_annual_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and annual return of reinvesting the whole capital in every trade, next to buy and hold."""
    bt = _backtest(spark, tables_dir, "strategy_annual_return")
    hold = series.buy_and_hold_returns(load_clean_bars(spark, tables_dir))
    return _finish(bt, outcomes.compounded_returns(bt.trades(), bt.strategies(), hold))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's best strategy of the past, measured in the following year (choices are stored)."""
    job = "walk_forward_backtest"
    bt = _backtest(spark, tables_dir, job, include_inactive=True)
    chosen = outcomes.yearly_choices(bt.trades(), bt.strategies(), bt.clean)
    return _finish(bt, replace_stage(chosen, f"{job_folder(spark, tables_dir, job)}/yearly_choices", ["ticker", "year"]))


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strategy report written as JSON lines of positional arrays; returns the lines."""
    bt = _backtest(spark, tables_dir, "export_json")
    rep = bt.report()
    path = f"{job_folder(spark, tables_dir, 'export_json')}/report_json"
    return _finish(bt, export_json_lines(rep, path))


def portfolio_equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily worth of trading every ticker by each active rule, and how far it lies below its peak (stored)."""
    job = "portfolio_equity_curve"
    bt = _backtest(spark, tables_dir, job)
    curve = equity_curve(bt.clean, bt.orders(), bt.parameters)
    return _finish(bt, replace_stage(curve, f"{job_folder(spark, tables_dir, job)}/equity_curve", ["days", "multiplier", "date"]))
