"""As-of lookups: the last value of a series at or before given times.

A time-ordered series such as an intraday index cannot be ordered in one task at scale. Times are
cut into UTC days instead: inside a day the last value is found with a window partitioned by day
(bounded by one day of data); a time whose day holds no earlier value takes the last value of an
earlier day from a one-row-per-day table, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SECONDS_PER_DAY = 86400


def last_value_asof(points: DataFrame, series: DataFrame) -> DataFrame:
    """(datum, value) for every distinct ``points.datum``: the series value at the greatest series
    datum <= that datum, or NULL when none exists.

    ``series`` has columns (datum, value) with non-NULL values.
    """
    pts = points.select("datum").distinct().withColumn("_day", F.floor(F.col("datum") / SECONDS_PER_DAY))
    ser = series.select("datum", "value").withColumn("_day", F.floor(F.col("datum") / SECONDS_PER_DAY))

    merged = (
        ser.select("_day", "datum", "value", F.lit(0).alias("_is_point"))
        .unionByName(pts.select("_day", "datum", F.lit(None).cast(ser.schema["value"].dataType).alias("value"),
                                F.lit(1).alias("_is_point")))
    )
    in_day_order = (
        Window.partitionBy("_day").orderBy("datum", "_is_point")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_day = merged.withColumn("_found", F.last("value", ignorenulls=True).over(in_day_order)) \
        .where(F.col("_is_point") == 1).select("_day", "datum", "_found")

    day_last = ser.groupBy("_day").agg(F.max_by("value", "datum").alias("_last"))
    days = day_last.unionByName(
        pts.select("_day").distinct().withColumn("_last", F.lit(None).cast(ser.schema["value"].dataType)),
    ).groupBy("_day").agg(F.max("_last").alias("_last"))
    # One row per day: a single ordered window over it is bounded by the calendar.
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    out = in_day.join(carried, "_day", "left")
    return out.select("datum", F.coalesce("_found", "_carried").alias("value"))
