"""Returns, interpolation, the trading calendar and the game's bookkeeping on small inputs."""

import pytest
from pyspark.sql import functions as F

from sparkbars.functions.values import annualized_return, interpolate
from sparkbars.operators import calendars, game
from tests.bars import DAY, SERIES_A, bars


def test_annualized_return_checks(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 31557600), (1.0, 2.0, 31557600), (1.0, 2.0, 0), (0.0, 2.0, 100), (1.0, None, 100)],
        "s double, e double, secs long")
    got = [r.r for r in df.select(annualized_return(F.col("s"), F.col("e"), F.col("secs")).alias("r")).collect()]
    assert got[0] == 0.0 and got[1] == 1.0
    assert got[2:] == [None, None, None]


def test_interpolation_truncates_and_guards(spark):
    df = spark.createDataFrame([(0, 1, 5, 0, 150), (0, 1, 2, 7, 0), (3, 3, 3, 0, 9)], "x0 int, x int, x1 int, y0 int, y1 int")
    got = [r.v for r in df.select(interpolate("x0", "x", "x1", "y0", "y1").alias("v")).collect()]
    assert got == [30, 4, None]


def _dates(spark, datums):
    rows = [("T", d, f"1970-01-{i + 1:02d}") for i, d in enumerate(datums)]
    return spark.createDataFrame(rows, "ticker string, datum long, formatted_date string")


def test_calendar_numbers_around_anchor(spark):
    clean = _dates(spark, [10, 20, 30, 40])
    cal = calendars.trading_calendar(clean, anchor=25)
    assert [r.day_index for r in cal.orderBy("datum").collect()] == [-2, -1, 0, 1]
    (b,) = calendars.calendar_bounds(calendars.trading_calendar(clean, anchor=30), anchor=30).collect()
    assert (b.n_before, b.end_time) == (2, 1)


def test_register_players_numbers_new_names_by_text(spark):
    stored = spark.createDataFrame([(1, "b")], "player_id long, username string")
    incoming = spark.createDataFrame([("c",), ("a",), ("b",), ("a",)], "username string")
    out = game.register_players(stored, incoming)
    assert sorted(map(tuple, out.collect())) == [(1, "b"), (2, "a"), (3, "c")]
    again = game.register_players(out, incoming)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_register_players_keeps_case_space_and_empty_names(spark):
    stored = spark.createDataFrame([(5, "Ann")], "player_id long, username string")
    incoming = spark.createDataFrame([("ann",), (" Ann",), ("",), ("Ann",)], "username string")
    out = {r.username: r.player_id for r in game.register_players(stored, incoming).collect()}
    assert out == {"Ann": 5, "": 6, " Ann": 7, "ann": 8}


def test_portfolio_value_check(spark):
    clean = bars(spark, SERIES_A)
    cal = calendars.trading_calendar(clean, anchor=1 * DAY)
    end_time = calendars.calendar_bounds(cal, 1 * DAY).first()["end_time"]
    panel = game.daily_price_panel(clean, cal, end_time)
    orders = spark.createDataFrame(
        [(1, 7, "AAA", 1, 10), (2, 7, "AAA", 8, -10), (2, 7, "AAA", 8, -10)],
        "order_id long, run_id long, ticker string, game_time int, num_shares long")
    runs = spark.createDataFrame([(7, "u", None, None)], "run_id long, username string, start_cash float, step int")
    settled = game.settle_orders(orders, panel, end_time)
    rows = {r.game_time: r for r in game.portfolio_value(runs, settled, panel, end_time).collect()}
    assert [rows[d].net_worth for d in (0, 7, 14)] == [10000.0, 10000.0, 10040.0]
    assert rows[7].cash == 9900.0


def test_settlement_statuses(spark):
    clean = bars(spark, SERIES_A)
    cal = calendars.trading_calendar(clean, anchor=3 * DAY)
    panel = game.daily_price_panel(clean, cal, 12)
    orders = spark.createDataFrame(
        [(1, 1, None, 0, 5), (2, 1, "AAA", 0, 0), (3, 1, "AAA", 50, 1), (4, 1, "AAA", -5, 1),
         (5, 1, "ZZZ", 1, 1), (6, 1, "AAA", 2, 1)],
        "order_id long, run_id long, ticker string, game_time int, num_shares long")
    got = {r.order_id: r.status for r in game.settle_orders(orders, panel, 12).collect()}
    assert got == {1: "no_ticker", 2: "zero_shares", 3: "after_end", 4: "no_price", 5: "no_price", 6: "ok"}


def test_mask_tickers_are_distinct_letters_and_repeatable(spark):
    rows = [(r, f"T{i:03d}") for r in (1, 2) for i in range(300)] + [(1, None)]
    orders = spark.createDataFrame(rows, "run_id long, ticker string")
    a = game.mask_tickers(orders, seed=3)
    got = a.collect()
    assert len(got) == 600
    assert all(len(r.alias) == 4 and r.alias.isalpha() and r.alias.isupper() for r in got)
    for run in (1, 2):
        aliases = [r.alias for r in got if r.run_id == run]
        assert len(set(aliases)) == len(aliases)
    assert sorted(map(tuple, game.mask_tickers(orders, seed=3).collect())) == sorted(map(tuple, got))
    by_run = {(r.run_id, r.ticker): r.alias for r in got}
    assert sum(by_run[(1, t)] == by_run[(2, t)] for t in [f"T{i:03d}" for i in range(300)]) < 5


@pytest.mark.parametrize("factor", [5.0])
def test_surge_start_and_peak(spark, factor):
    from sparkbars.operators.surges import surge_events

    closes = [10, 9, 2, 3, 12, 15, 15, 4]
    (s,) = surge_events(bars(spark, closes), factor=factor, window=4).collect()
    assert s.start_datum == 3 * DAY and s.peak_datum == 6 * DAY and s.ratio == pytest.approx(7.5)
