"""Fault counts over the bars as stored: repeats, revisions, bad prices and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.sources.tables import STORED_BAR_COLUMNS

# Bars loaded more than this long after the time they describe are late (3 days).
DEFAULT_LATE_SECONDS = 259200


def _later_than(ingested_at: Column, datum: Column, lag_seconds: int) -> Column:
    """ingested_at more than ``lag_seconds`` after datum, compared in whole microseconds."""
    return F.unix_micros(ingested_at) > (datum + F.lit(lag_seconds)) * F.lit(1_000_000)


def _bad_price(c: Column) -> Column:
    return F.isnan(c) | (c <= 0) | (c == F.lit(float("inf")))


def bar_quality_report(stored: DataFrame, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Per ticker: rows, repeated rows, revised keys, NULL and bad closes, swapped high/low, late rows.

    Three hash aggregates, each combining partially before its shuffle: identical rows, then
    (ticker, datum) keys, then tickers.
    """
    copies = stored.groupBy(*STORED_BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    per_key = copies.groupBy("ticker", "datum").agg(
        F.sum(m).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("close").isNull(), m).otherwise(0)).alias("_null_close"),
        F.sum(F.when(_bad_price(F.col("close")), m).otherwise(0)).alias("_bad_close"),
        F.sum(F.when(F.col("high") < F.col("low"), m).otherwise(0)).alias("_swapped"),
        F.sum(F.when(_later_than(F.col("ingested_at"), F.col("datum"), late_seconds), m).otherwise(0)).alias("_late"),
    )
    return per_key.groupBy("ticker").agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_distinct") >= 2).cast("long").alias("revised_keys"),
        F.sum("_null_close").cast("long").alias("null_close"),
        F.sum("_bad_close").cast("long").alias("bad_close"),
        F.sum("_swapped").cast("long").alias("high_below_low"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def late_bar_report(stored: DataFrame, lag_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Distinct stored rows loaded more than ``lag_seconds`` after their datum, with the delay."""
    late = stored.where(_later_than(F.col("ingested_at"), F.col("datum"), lag_seconds))
    rows = late.select("ticker", "datum", "ingested_at").distinct()
    return rows.select(
        "ticker", "datum", "ingested_at",
        (F.unix_seconds("ingested_at") - F.col("datum")).cast("long").alias("delay_seconds"),
    )


def distinct_bar_times_approx(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ticker: estimated distinct datums (HyperLogLog++, about 1% error) and exact rows.

    The sketch has a fixed size per ticker and merges across tasks, so a ticker with a huge
    number of bars costs no more memory than a small one.
    """
    return stored.groupBy("ticker").agg(
        F.approx_count_distinct("datum", rsd).cast("long").alias("approx_times"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


# Closes of the two sources agree when they differ by at most this much (half a cent).
DEFAULT_CLOSE_TOLERANCE = 0.005


def reconcile_closes(csv_bars: DataFrame, clean_bars: DataFrame,
                     tolerance: float = DEFAULT_CLOSE_TOLERANCE) -> DataFrame:
    """Daily closes of the CSV downloads beside the stored closes of the same ticker and date.

    An inner equi-join on (ticker, formatted_date): both sides shuffle on that key, which spreads
    even one very long ticker over many tasks because its dates differ. Only the four columns used
    are read from either side. The difference is taken in doubles of the two float closes.
    """
    csv_side = csv_bars.select("ticker", "formatted_date", F.col("close").alias("csv_close"))
    stored_side = clean_bars.select("ticker", "formatted_date", F.col("close").alias("stored_close"))
    diff = F.col("csv_close").cast("double") - F.col("stored_close").cast("double")
    return (
        csv_side.join(stored_side, ["ticker", "formatted_date"])
        .withColumn("diff", diff)
        .withColumn("agree", F.when(F.col("diff").isNotNull(), F.abs(F.col("diff")) <= F.lit(tolerance)))
        .select("ticker", "formatted_date", "csv_close", "stored_close", "diff", "agree")
    )
