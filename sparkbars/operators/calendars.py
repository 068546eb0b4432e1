"""The shared trading calendar: one row per trading date, numbered around an anchor time.

The calendar has one row per date that has any bar, so its size is bounded by the number of days
in the span (about 252 per year) whatever the number of bars. Ordering it in a single task is
therefore cheap and safe, and it is small enough to broadcast once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Epoch seconds of 2015-02-02 14:30 UTC, the default origin of trading-day numbers.
DEFAULT_ANCHOR = 1422887400


def trading_calendar(clean: DataFrame, anchor: int = DEFAULT_ANCHOR) -> DataFrame:
    """(formatted_date, datum, day_index): day 0 is the first date at or after ``anchor``.

    A date's datum is the least datum of any bar on it. day_index counts dates with a datum at or
    before this one, minus one, minus the dates before the anchor, so earlier dates are negative.
    """
    dates = clean.groupBy("formatted_date").agg(F.min("datum").alias("datum"))
    upto = Window.orderBy("datum").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    before = F.sum(F.when(F.col("datum") < F.lit(anchor), 1).otherwise(0)).over(everything)
    return dates.select(
        "formatted_date", "datum",
        (F.count(F.lit(1)).over(upto) - 1 - before).cast("int").alias("day_index"),
    )


def calendar_bounds(calendar: DataFrame, anchor: int = DEFAULT_ANCHOR) -> DataFrame:
    """One row: n_before (dates before the anchor) and end_time (the last day number)."""
    return calendar.agg(
        F.count_if(F.col("datum") < F.lit(anchor)).cast("long").alias("n_before"),
        F.max("day_index").cast("int").alias("end_time"),
    )


def trading_day_gaps(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: trading days with a bar (present) and without (missing) between its first and last date."""
    per_day = clean.select("ticker", "formatted_date").distinct()
    spans = per_day.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("present"),
        F.min("formatted_date").alias("_first"),
        F.max("formatted_date").alias("_last"),
    )
    cal = calendar.select("formatted_date", "day_index")
    first = cal.select(F.col("formatted_date").alias("_first"), F.col("day_index").alias("_i0"))
    last = cal.select(F.col("formatted_date").alias("_last"), F.col("day_index").alias("_i1"))
    joined = spans.join(first, "_first").join(last, "_last")
    return joined.select(
        "ticker",
        F.col("present").cast("long").alias("present"),
        (F.col("_i1") - F.col("_i0") + 1 - F.col("present")).cast("long").alias("missing"),
    )
