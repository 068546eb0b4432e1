"""Long series split into chunks of consecutive bars, so no ticker has to fit in one task.

Windows over a ticker's bars (averages, previous and next bar, signals) normally need every bar
of the ticker in one partition. A ticker with intraday bars can hold a large share of all rows,
so instead:

1. Bars get their number within the ticker (``bar_no``) from offsets of short spans of time: bars
   are ranked inside each (ticker, span of ``SPAN_DAYS`` days), and a table of counts with one row
   per ticker and span, whose running sum per ticker is ordered over spans rather than bars, gives
   each span's offset. For daily bars this table is a small part of the bars.
2. Bars are cut into chunks of ``chunk_bars`` consecutive bars. Each chunk also receives copies of
   the ``lookback`` bars before it and the ``lookahead`` bars after it (its halo), so any window
   that looks at most that far back or ahead gives exact results on the chunk's own bars.
3. Windows run per (ticker, chunk); only the chunk's own bars (``_core``) are kept.

An ordinary daily series is a single chunk with no halo, so this costs it nothing but the
ranking; a hot ticker spreads over ``bars / chunk_bars`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days whose bars are ranked together: a task can sort that many even if there is a bar every second.
SPAN_DAYS = 32
# Bars per chunk: far above any daily history, small enough for one task to sort comfortably.
DEFAULT_CHUNK_BARS = 250_000


def day_of(datum: Column) -> Column:
    return F.floor(datum / F.lit(SECONDS_PER_DAY)).cast("long")


def number_bars(bars: DataFrame) -> DataFrame:
    """Add ``bar_no`` = 1, 2, ... per ticker in datum order (datums unique per ticker)."""
    keyed = bars.withColumn("_span", F.floor(day_of(F.col("datum")) / F.lit(SPAN_DAYS)).cast("long"))
    ranked = keyed.withColumn(
        "_in_span", F.row_number().over(Window.partitionBy("ticker", "_span").orderBy("datum")))
    counts = keyed.groupBy("ticker", "_span").agg(F.count(F.lit(1)).alias("_n"))
    # One row per ticker and span: ordering a ticker's spans is bounded by the calendar.
    earlier = Window.partitionBy("ticker").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("ticker", "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ranked.join(offsets, ["ticker", "_span"])
    return numbered.withColumn("bar_no", (F.col("_offset") + F.col("_in_span")).cast("long")) \
        .drop("_in_span", "_offset")


def lay_out_chunks(numbered: DataFrame, lookback: int, lookahead: int = 0,
                   chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Rows of each chunk plus its halo, tagged ``_chunk`` and ``_core`` (True for its own bars).

    A chunk is never shorter than the window that looks out of it.
    """
    chunk_bars = max(chunk_bars, lookback, lookahead, 1)
    pos = F.col("bar_no") - 1
    chunk = F.floor(pos / F.lit(chunk_bars)).cast("long")
    within = pos - chunk * F.lit(chunk_bars)
    copies = F.array_compact(F.array(
        F.struct(chunk.alias("_chunk"), F.lit(True).alias("_core")),
        F.when(within >= F.lit(chunk_bars - lookback) if lookback > 0 else F.lit(False),
               F.struct((chunk + 1).alias("_chunk"), F.lit(False).alias("_core"))),
        F.when((within < F.lit(lookahead)) & (chunk > 0) if lookahead > 0 else F.lit(False),
               F.struct((chunk - 1).alias("_chunk"), F.lit(False).alias("_core"))),
    ))
    return numbered.select("*", F.inline(copies))


def chunk_order() -> Window:
    """Window over one chunk of one ticker in time order."""
    return Window.partitionBy("ticker", "_chunk").orderBy("datum")


def over_chunks(bars: DataFrame, lookback: int, lookahead: int = 0,
                chunk_bars: int = DEFAULT_CHUNK_BARS) -> DataFrame:
    """Bars numbered per ticker and laid out in chunks with halos (see :func:`lay_out_chunks`)."""
    return lay_out_chunks(number_bars(bars), lookback=lookback, lookahead=lookahead, chunk_bars=chunk_bars)


def core_rows(laid: DataFrame) -> DataFrame:
    """Only each chunk's own bars, without the layout columns."""
    return laid.where(F.col("_core")).drop("_chunk", "_core", "_span")


def previous_rows(rows: DataFrame, series: list[str], columns: list[str]) -> DataFrame:
    """Add ``previous``: ``columns`` of the row before in the same series, NULL for its first one.

    Rows are ordered within their chunk; the first of a chunk gets the last row of the nearest earlier chunk
    from a table of one row per series and chunk.
    """
    last = rows.groupBy(*series, "_chunk").agg(F.max_by(F.struct(*columns), "datum").alias("_last"))
    before = last.select(*series, "_chunk", F.lag("_last").over(Window.partitionBy(*series).orderBy("_chunk")).alias("_before"))
    within = F.lag(F.struct(*columns)).over(Window.partitionBy(*series, "_chunk").orderBy("datum"))
    return rows.withColumn("previous", within).join(before, [*series, "_chunk"]) \
        .withColumn("previous", F.coalesce("previous", "_before")).drop("_before")


def running_total(rows: DataFrame, series: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` from the first row of the series to this one, carried from chunk to chunk."""
    totals = rows.groupBy(*series, "_chunk").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*series, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*series, "_chunk").orderBy("datum").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum(value).over(within)).join(carried, [*series, "_chunk"]) \
        .withColumn(name, F.col(name) + F.col("_carried")).drop("_carried")


def window_extremes(df: DataFrame, wanted: dict[str, tuple]) -> DataFrame:
    """Greatest or least values over windows of many bars, all of them built in the same passes.

    ``wanted`` gives for each new column ``(column, span, pick, shift)``: the ``pick`` (``F.greatest`` or
    ``F.least``) over the last ``span`` bars of the chunk, this one included, when ``shift`` is ``F.lag``, and over
    the next ``span`` bars, this one excluded, when it is ``F.lead``. NULLs are skipped.

    Built by doubling: log2(span) steps, each O(1) per row, where a sliding frame would re-aggregate all
    ``span`` rows for every row. Only the latest step is kept, so rows stay narrow.
    """
    if min(span for _, span, _, _ in wanted.values()) < 1:
        raise ValueError("span must be positive")
    w = chunk_order()
    reached, held = dict.fromkeys(wanted, 1), {name: column for name, (column, *_) in wanted.items()}
    while growing := [name for name, (_, span, _, _) in wanted.items() if reached[name] * 2 <= span]:
        step, outdated = {}, []
        for name in growing:
            _, _, pick, shift = wanted[name]
            wider = f"_{name}_{reached[name] * 2}"
            step[wider] = pick(F.col(held[name]), shift(held[name], reached[name]).over(w))
            outdated += [held[name]] if reached[name] > 1 else []
            held[name], reached[name] = wider, reached[name] * 2
        df = df.withColumns(step).drop(*outdated)
    found = {}
    for name, (_, span, pick, shift) in wanted.items():
        first = F.lead(held[name], 1).over(w) if shift is F.lead else F.col(held[name])
        rest = span - reached[name] + (shift is F.lead)
        found[name] = pick(first, shift(held[name], rest).over(w))
    return df.withColumns(found).drop(*[held[name] for name in wanted if reached[name] > 1])


def trailing_extreme(df: DataFrame, col: str, span: int, pick, name: str) -> DataFrame:
    """``name`` = ``pick`` of ``col`` over the last ``span`` bars of the chunk, this one included (see
    :func:`window_extremes`). Needs a lookback halo of ``span - 1`` bars."""
    return window_extremes(df, {name: (col, span, pick, F.lag)})


def forward_extreme(df: DataFrame, col: str, span: int, pick, name: str) -> DataFrame:
    """``name`` = ``pick`` of ``col`` over the next ``span`` bars, this one excluded (NULL when
    no later bar has a value). Needs a lookahead halo of ``span`` bars."""
    return window_extremes(df, {name: (col, span, pick, F.lead)})
