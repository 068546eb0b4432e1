"""Bookkeeping of the share-trading game: players, game setup, ticker aliases and portfolios.

A game replays history on the shared trading calendar: day 0 is the first trading day at or
after the anchor, orders settle at the close of their day, and each run is reported every
``step`` days. Everything here works on whole tables of runs and orders at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.ranking import number_rows

DEFAULT_START_CASH = 10000.0
DEFAULT_STEP = 7
ALIAS_LETTERS = 4
ALIAS_SPACE = 26 ** ALIAS_LETTERS
# Step between consecutive aliases of one run: odd and not a multiple of 13, hence coprime with
# 26^4, so the first 26^4 steps from any start give distinct aliases.
ALIAS_STRIDE = 170_141


# ---------------------------------------------------------------- players

def register_players(stored: DataFrame, incoming_names: DataFrame) -> DataFrame:
    """Get-or-create ids: stored rows stay; each new exact name gets max id + 1, + 2, ... by name.

    Names are compared as exact text (case, spaces and the empty string count). New names are
    numbered with a distributed row number, so a large batch of sign-ups never meets in one task.
    """
    names = incoming_names.select(F.col("username")).where(F.col("username").isNotNull()).distinct()
    new = names.join(stored.select("username"), "username", "left_anti")
    top = stored.agg(F.max("player_id")).first()[0] or 0  # one aggregate value
    numbered = number_rows(new, ["username"], "_rank")
    fresh = numbered.select((F.lit(int(top)) + F.col("_rank")).cast("long").alias("player_id"), "username")
    return stored.select(F.col("player_id").cast("long"), "username").unionByName(fresh)


# ---------------------------------------------------------------- orders and prices

def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (rows sharing an order_id are copies), with the number of copies."""
    cols = [c for c in orders.columns if c != "order_id"]
    return orders.groupBy("order_id").agg(
        F.first(F.struct(*cols)).alias("_o"), F.count(F.lit(1)).alias("copies")
    ).select("order_id", *[F.col(f"_o.{c}").alias(c) for c in cols], "copies")


def daily_closes(clean: DataFrame) -> DataFrame:
    """One row per ticker and date: the first ``datum`` of its bars, and the last one with a close (``closed``) with that ``close``."""
    closed = F.when(F.col("close").isNotNull(), F.col("datum"))
    return clean.groupBy("ticker", "formatted_date").agg(
        F.min("datum").alias("datum"), F.max(closed).alias("closed"), F.max_by("close", closed).alias("close"))


def daily_price_panel(clean: DataFrame, calendar: DataFrame, end_time: int) -> DataFrame:
    """(ticker, day_index, price): the close of the ticker's latest bar with a close on or before
    each trading day, from its first such day through ``end_time``.

    Bars are first reduced to one close per ticker and trading day (a hash aggregate); the panel
    then has one row per ticker and day, so each ticker's forward fill orders at most one row per
    calendar day, never its raw bars.
    """
    cal = calendar.select("formatted_date", "day_index")
    priced = clean.where(F.col("close").isNotNull()).select("ticker", "datum", "formatted_date", "close")
    daily = priced.join(cal, "formatted_date").groupBy("ticker", "day_index").agg(
        F.max_by("close", "datum").alias("_close"))
    first = daily.groupBy("ticker").agg(F.min("day_index").alias("_first"))
    days = first.where(F.col("_first") <= F.lit(end_time)).select(
        "ticker", F.explode(F.sequence(F.col("_first"), F.lit(end_time))).alias("day_index"))
    filled = days.join(daily, ["ticker", "day_index"], "left")
    order = Window.partitionBy("ticker").orderBy("day_index").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("ticker", "day_index", F.last("_close", ignorenulls=True).over(order).alias("price"))


def settle_orders(orders: DataFrame, panel: DataFrame, end_time: int) -> DataFrame:
    """Distinct orders with ``status`` and the settlement ``price``.

    status is the first that applies: 'no_ticker', 'zero_shares', 'after_end' (after the last
    trading day), 'no_price' (no close of the ticker on or before the order's day), else 'ok'.
    """
    unique = distinct_orders(orders)
    joined = unique.join(
        panel.select("ticker", F.col("day_index").alias("game_time"), "price"),
        ["ticker", "game_time"], "left",
    )
    status = (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("num_shares") == 0, "zero_shares")
        .when(F.col("game_time") > F.lit(end_time), "after_end")
        .when(F.col("price").isNull(), "no_price")
        .otherwise("ok")
    )
    return joined.withColumn("status", status)


def ticker_exposure(settled: DataFrame) -> DataFrame:
    """Per run and ticker over settled orders: net shares, order count and last order day."""
    ok = settled.where(F.col("status") == "ok")
    return ok.groupBy("run_id", "ticker").agg(
        F.sum("num_shares").cast("long").alias("net_shares"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.max("game_time").cast("int").alias("last_game_time"),
    )


# ---------------------------------------------------------------- runs

def run_settings(runs: DataFrame) -> DataFrame:
    """(run_id, username, start_cash, step) with the game's defaults for missing values."""
    return runs.select(
        "run_id", "username",
        F.coalesce(F.col("start_cash").cast("double"), F.lit(DEFAULT_START_CASH)).alias("start_cash"),
        F.coalesce(F.col("step").cast("int"), F.lit(DEFAULT_STEP)).alias("step"),
    )


def _report_day(game_time: Column, step: Column) -> Column:
    """The first reporting day (0, step, 2 step, ...) on or after an order's day."""
    up = F.ceil(game_time.cast("double") / step.cast("double")).cast("int") * step
    return F.greatest(up, F.lit(0))


def portfolio_value(runs: DataFrame, settled: DataFrame, panel: DataFrame, end_time: int) -> DataFrame:
    """Cash, holdings and net worth of every run on days 0, step, 2 step, ... <= end_time.

    Orders settle at their day's price; each order counts from the first reporting day on or
    after its day. Per (run, ticker) the share count is a running sum over reporting days, valued
    at that day's price from the panel.
    """
    settings = run_settings(runs).select("run_id", "start_cash", "step")
    ok = settled.where(F.col("status") == "ok").join(settings, "run_id")
    flows = ok.select(
        "run_id", "ticker", "step",
        _report_day(F.col("game_time"), F.col("step")).alias("game_time"),
        F.col("num_shares").cast("long").alias("shares"),
        (F.col("num_shares").cast("double") * F.col("price").cast("double")).alias("spent"),
    ).groupBy("run_id", "ticker", "game_time", "step").agg(
        F.sum("shares").alias("shares"), F.sum("spent").alias("spent"))

    report_days = settings.select(
        "run_id", "start_cash",
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(end_time), F.lit(0)), F.col("step"))).alias("game_time"),
    ).where(F.col("game_time") <= F.lit(end_time))

    # A position stays the same from one reporting day with orders to the next: sums are taken over orders alone.
    order = Window.partitionBy("run_id", "ticker").orderBy("game_time")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    last_day = F.coalesce(F.lead("game_time").over(order) - F.col("step"), F.lit(end_time))
    positions = flows.where(F.col("game_time") <= F.lit(end_time)).select(
        "run_id", "ticker", "game_time", "step", last_day.alias("last_day"),
        F.sum("shares").over(running).alias("held"), F.sum("spent").over(running).alias("spent_to_date"),
    ).withColumn("game_time", F.explode(F.sequence("game_time", "last_day", "step")))
    valued = positions.join(
        panel.select("ticker", F.col("day_index").alias("game_time"), "price"), ["ticker", "game_time"], "left"
    ).groupBy("run_id", "game_time").agg(
        F.sum(F.col("held").cast("double") * F.col("price").cast("double")).alias("holdings"),
        F.sum("spent_to_date").alias("spent"),
    )
    out = report_days.join(valued, ["run_id", "game_time"], "left").select(
        "run_id", F.col("game_time").cast("int"),
        (F.col("start_cash") - F.coalesce("spent", F.lit(0.0))).alias("cash"),
        F.coalesce("holdings", F.lit(0.0)).alias("holdings"),
    )
    return out.withColumn("net_worth", F.col("cash") + F.col("holdings"))


def game_leaderboard(portfolio: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's last reported net worth, ranked 1 = richest (ties to the smaller run_id)."""
    final = portfolio.groupBy("run_id").agg(
        F.max_by(F.struct("game_time", "net_worth"), "game_time").alias("_f"))
    rows = final.join(runs.select("run_id", "username"), "run_id").select(
        "run_id", "username", F.col("_f.game_time").alias("game_time"), F.col("_f.net_worth").alias("net_worth"),
        (-F.col("_f.net_worth")).alias("_neg_worth"),
    )
    ranked = number_rows(rows, ["_neg_worth", "run_id"], "_rank")
    return ranked.select("run_id", "username", "game_time", "net_worth", F.col("_rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- aliases

def _base26(n: Column) -> Column:
    letters = [F.char((F.floor(n / F.lit(26 ** p)) % 26 + 65).cast("long")) for p in range(ALIAS_LETTERS - 1, -1, -1)]
    return F.concat(*letters)


def mask_tickers(orders: DataFrame, seed: int = 0) -> DataFrame:
    """Per run, a distinct four-letter alias for each traded ticker, reproducible from ``seed``.

    Tickers of a run are ordered by a seeded hash; the k-th gets start + k x stride (mod 26^4),
    where start is the run's own seeded hash. The stride is coprime with 26^4, so aliases of a
    run never collide (up to 26^4 tickers), and different runs start at different places.
    """
    pairs = orders.where(F.col("ticker").isNotNull()).select("run_id", "ticker").distinct()
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("run_id").cast("string"), F.col("ticker")))
    start = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("run_id").cast("string"))), 1, 12),
                   16, 10).cast("long") % F.lit(ALIAS_SPACE)
    ranked = pairs.select(
        "run_id", "ticker",
        (F.row_number().over(Window.partitionBy("run_id").orderBy(key, F.col("ticker"))) - 1).alias("_k"),
        start.alias("_start"),
    )
    code = (F.col("_start") + F.col("_k").cast("long") * F.lit(ALIAS_STRIDE)) % F.lit(ALIAS_SPACE)
    return ranked.select("run_id", "ticker", _base26(code).alias("alias"))
