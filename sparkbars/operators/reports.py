"""Strategy reports: nine metrics per strategy and the key/value scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.values import SECONDS_PER_DAY, log_return

REPORT_METRICS = [
    "total_transactions", "winning", "losing", "nothing", "avg_win_ln", "avg_lose_ln",
    "naive_revenue", "avg_hold_days", "total_hold_days",
]
SCORECARD_METRICS = REPORT_METRICS + ["avg_win", "avg_lose", "num_days"]


def _whole_days(seconds):
    """Integer division by a day (floor), kept in integers so large sums stay exact."""
    return ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def report_aggregates(b=None, s=None, hold=None) -> list:
    """The nine report metrics as aggregate expressions over trade rows.

    Wins, losses and flats count s > b, s < b and s = b, so a trade without a sell fill counts
    in none of them but still in the total and the hold time. The hold total is integer-divided
    by a day once, after summing; the mean keeps its fraction.
    """
    b = F.col("price_buy") if b is None else b
    s = F.col("price_sell") if s is None else s
    hold = (F.col("date_sell_signal") - F.col("date_buy_signal")) if hold is None else hold
    ln = log_return(b.cast("double"), s.cast("double"))
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(s > b).cast("long").alias("winning"),
        F.count_if(s < b).cast("long").alias("losing"),
        F.count_if(s == b).cast("long").alias("nothing"),
        F.avg(F.when(s > b, ln)).alias("avg_win_ln"),
        F.avg(F.when(s < b, ln)).alias("avg_lose_ln"),
        F.sum((s - b).cast("double")).alias("naive_revenue"),
        (F.avg(hold) / F.lit(float(SECONDS_PER_DAY))).alias("avg_hold_days"),
        _whole_days(F.sum(hold)).alias("total_hold_days"),
    ]


def strategy_report(trades: DataFrame) -> DataFrame:
    """One row per strategy with at least one trade."""
    return trades.groupBy("strategy_id").agg(*report_aggregates())


def strategy_scorecard(trades: DataFrame, strategies: DataFrame, bar_counts: DataFrame) -> DataFrame:
    """Twelve (strategy_id, metric, value) rows per reported strategy.

    ``bar_counts`` holds (ticker, num_days), the ticker's number of clean bars.
    """
    b, s = F.col("price_buy"), F.col("price_sell")
    metrics = trades.groupBy("strategy_id").agg(
        *report_aggregates(),
        F.avg(F.when(s > b, (s - b).cast("double"))).alias("avg_win"),
        F.avg(F.when(s < b, (s - b).cast("double"))).alias("avg_lose"),
    )
    wide = (
        metrics.join(strategies.select("strategy_id", "ticker"), "strategy_id")
        .join(bar_counts, "ticker", "left")
    )
    return wide.select(
        "strategy_id",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in SCORECARD_METRICS
        ])),
    )
