"""Moving averages of close, computed once per distinct window length.

An "N-bar" average here spans the current bar and the N bars before it (N + 1 bars), except at
bar N itself, where only N bars exist; before bar N it is NULL. NULL closes count as bars but are
left out of the mean. The mean is taken in double precision and rounded to a 32-bit float, the
precision in which prices are stored and compared.

Instead of re-aggregating a sliding frame of up to N + 1 rows per bar, each ticker keeps a
running sum and count of its closes; the mean over the frame is the difference of two running
values, found with ``lag``. Closes are split into parts of different size, whose running sums are
exact, so no digit of a small price is lost after large ones, and a mean depends only on the closes
in its frame. All lengths share one window specification, so Spark evaluates them
in a single ``Window`` operator. The jobs run it over chunks of each series (see
``operators.chunks``), so one long series does not have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, core_rows, over_chunks

#: Prices are split at these steps. Sums of each part are exact over a chunk for prices from 1e-7 to 1e14.
COARSE, FINE = 2.0 ** 12, 2.0 ** -12


def bar_order() -> Window:
    """Bars of one ticker in time order."""
    return Window.partitionBy("ticker").orderBy("datum")


def ma_column(days: int) -> str:
    return f"ma_{days}"


def _split_price(price: Column) -> list[Column]:
    """Parts that add up to a price: a multiple of ``COARSE``, one of ``FINE`` below that, and the rest."""
    coarse = F.floor(price / F.lit(COARSE)).cast("double") * F.lit(COARSE)
    fine = F.floor((price - coarse) / F.lit(FINE)).cast("double") * F.lit(FINE)
    return [coarse, fine, price - coarse - fine]


def _frame_mean(days: int, bar_no: Column, run_sums: list[Column], run_count: Column, order: Window) -> Column:
    back = days + 1
    total = sum((run_sum - F.lag(run_sum, back, 0.0).over(order) for run_sum in run_sums), F.lit(0.0))
    count = run_count - F.lag(run_count, back, 0).over(order)
    mean = F.try_divide(total, count.cast("double"))
    return F.when(bar_no >= F.lit(days), mean).cast("float")


def with_moving_averages(bars: DataFrame, lengths: Iterable[int], value: str = "close",
                         order: Window | None = None) -> DataFrame:
    """Add ``ma_<d>`` (float) for every length d, plus ``bar_no`` (1, 2, ... per ticker by datum).

    With ``order`` (a window over chunks of a series, see ``operators.chunks``), ``bar_no`` must
    already be present and the running sums restart in every chunk; their differences over at
    most d + 1 bars are the same as over the whole series.
    """
    lengths = sorted({int(d) for d in lengths})
    for d in lengths:
        if d <= 0:
            raise ValueError(f"window length must be positive, got {d}")
    order = order if order is not None else bar_order()
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_sums = {f"_run_sum_{at}": F.coalesce(F.sum(part).over(running), F.lit(0.0))
                for at, part in enumerate(_split_price(F.col(value).cast("double")))}
    columns = {**run_sums, "_run_count": F.count(F.col(value)).over(running)}
    if "bar_no" not in bars.columns:
        columns = {"bar_no": F.row_number().over(order), **columns}
    staged = bars.withColumns(columns)
    means = {
        ma_column(d): _frame_mean(d, F.col("bar_no"), [F.col(name) for name in run_sums], F.col("_run_count"), order)
        for d in lengths
    }
    return staged.withColumns(means).drop(*run_sums, "_run_count")


def chunked_averages(clean: DataFrame, lengths: list[int], chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """``with_moving_averages`` over chunks of each series with a halo of the longest frame, so a
    long series spreads over many tasks; only each chunk's own bars are returned."""
    laid = over_chunks(clean.select("ticker", "datum", "close"), lookback=max(lengths) + 1,
                       chunk_bars=chunk_bars)
    return core_rows(with_moving_averages(laid, lengths, order=chunk_order()))


def moving_average(clean: DataFrame, days: int = 30, chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """One average of close of length ``days`` added to every clean bar."""
    wide = chunked_averages(clean, [days], chunk_bars)
    return wide.select("ticker", "datum", "close", F.col(ma_column(days)).alias("ma"))


def long_averages(wide: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Turn ``ma_<d>`` columns into rows (ticker, datum, days, ma), warm-up NULLs included."""
    lengths = sorted({int(d) for d in lengths})
    entries = F.array(*[
        F.struct(F.lit(d).cast("int").alias("days"), F.col(ma_column(d)).alias("ma")) for d in lengths
    ])
    return wide.select("ticker", "datum", F.inline(entries))


def moving_average_sweep(clean: DataFrame, lengths: Iterable[int],
                         chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Every needed average: one row per clean bar and distinct length."""
    lengths = sorted({int(d) for d in lengths})
    wide = chunked_averages(clean, lengths, chunk_bars)
    return long_averages(wide, lengths)


def ma_feature_map(averages: DataFrame) -> DataFrame:
    """One map per bar from window length to its average; warm-up lengths are left out.

    The map may be empty but is never NULL. Rows of one bar meet in a hash aggregate on
    (ticker, datum), with partial aggregation before the shuffle.
    """
    entry = F.when(F.col("ma").isNotNull(), F.struct(F.col("days").cast("int"), F.col("ma")))
    return averages.groupBy("ticker", "datum").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("ma")
    )


def feature_map_of_columns(wide: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """The same maps from ``ma_<d>`` columns, without a shuffle."""
    entries = F.array_compact(F.array(*[
        F.when(F.col(ma_column(d)).isNotNull(), F.struct(F.lit(d).cast("int").alias("days"), F.col(ma_column(d)).alias("ma")))
        for d in sorted(set(lengths))
    ]))
    return wide.select("ticker", "datum", F.map_from_entries(entries).alias("ma"))
