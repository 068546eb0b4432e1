"""Strategy parameters and the strategy grid (every priced ticker times every parameter pair)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.ranking import number_rows


@dataclass(frozen=True)
class Parameter:
    days: int
    multiplier: float  # exactly the stored 32-bit value, widened to a Python float


def strategy_parameters(params: DataFrame, include_inactive: bool = False) -> list[Parameter]:
    """Distinct (days, multiplier) pairs, sorted; repeated pairs count once.

    This is the only place a job brings rows to the driver: the grid is a small configuration
    table, and its window lengths become literal frame offsets, which Spark requires.
    """
    rows = params if include_inactive else params.where(F.col("active"))
    pairs = (
        rows.select(F.col("days").cast("int").alias("days"), F.col("multiplier").cast("float").alias("multiplier"))
        .where(F.col("days").isNotNull() & F.col("multiplier").isNotNull())
        .distinct()
        .orderBy("days", "multiplier")
        .collect()
    )
    return [Parameter(int(r.days), float(r.multiplier)) for r in pairs]


def window_lengths(parameters: list[Parameter]) -> list[int]:
    return sorted({p.days for p in parameters})


def parameter_entries(parameters: list[Parameter]) -> Column:
    """Array of (param_no, days, multiplier) structs; exploding it crosses rows with the grid."""
    return F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("param_no"),
            F.lit(p.days).cast("int").alias("days"),
            F.lit(p.multiplier).cast("float").alias("multiplier"),
        )
        for i, p in enumerate(parameters)
    ])


def number_tickers(clean: DataFrame) -> DataFrame:
    """(ticker, ticker_no): distinct tickers numbered 1, 2, ... in binary string order."""
    return number_rows(clean.select("ticker").distinct(), ["ticker"], "ticker_no")


def strategy_id(ticker_no: Column, param_no: Column, n_params: int) -> Column:
    """Strategies are numbered by ticker, then days, then multiplier: each ticker owns a block."""
    return ((ticker_no - 1) * F.lit(n_params) + param_no).cast("long")


def strategy_grid(tickers: DataFrame, parameters: list[Parameter]) -> DataFrame:
    """One strategy per numbered ticker and parameter pair.

    ``tickers`` is the output of ``number_tickers``. The product with the (literal) grid is an
    ``explode`` inside each task, so no join of the two is needed.
    """
    n = len(parameters)
    if n == 0:
        return tickers.sparkSession.createDataFrame(
            [], "strategy_id bigint, ticker string, days int, multiplier float")
    return (
        tickers.select("ticker", "ticker_no", F.inline(parameter_entries(parameters)))
        .select(
            strategy_id(F.col("ticker_no"), F.col("param_no"), n).alias("strategy_id"),
            "ticker", "days", "multiplier",
        )
    )
