"""The backtest's rules on small series with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from sparkbars.operators.grid import Parameter
from sparkbars.operators.indicators import ma_feature_map, moving_average_sweep
from sparkbars.operators.signals import active_signals, crossover_signals, ma_position, pair_trades
from sparkbars.operators.trades import fill_trades
from sparkbars.operators.reports import strategy_report
from sparkbars.plans.backtest import Backtest
from tests.bars import DAY, SERIES_A, SERIES_NULL, bars

TWO_DAY = [Parameter(2, 1.0)]


def trades_of(bt):
    rows = bt.trades().orderBy("date_buy_signal").collect()
    return [(r.date_buy_signal // DAY, r.date_sell_signal // DAY, r.price_buy, r.price_sell) for r in rows]


def test_series_a_trades_and_report(spark):
    bt = Backtest(bars(spark, SERIES_A), TWO_DAY)
    assert trades_of(bt) == [(4, 6, 10.0, 12.0), (8, 9, 14.0, 13.0), (11, 12, 11.0, 11.0), (14, 15, 14.0, None)]
    (rep,) = bt.report().collect()
    assert (rep.total_transactions, rep.winning, rep.losing, rep.nothing) == (4, 1, 1, 1)
    assert rep.avg_win_ln == pytest.approx(math.log(12 / 10))
    assert rep.avg_lose_ln == pytest.approx(math.log(13 / 14))
    assert rep.naive_revenue == pytest.approx(1.0)
    assert rep.avg_hold_days == pytest.approx(1.25)
    assert rep.total_hold_days == 5


def test_series_a_signals(spark):
    bt = Backtest(bars(spark, SERIES_A), TWO_DAY)
    got = {r.datum // DAY: r.action for r in bt.signals().collect()}
    assert [d for d in sorted(got) if got[d] == "buy"] == [4, 8, 11, 14]
    assert [d for d in sorted(got) if got[d] == "sell"] == [3, 6, 9, 12, 15]
    assert got[2] is None and got[7] is None  # after NULL and on a tie


def test_averages_span_n_plus_one_bars(spark):
    avg = moving_average_sweep(bars(spark, SERIES_A), [2]).orderBy("datum").collect()
    assert [r.ma for r in avg[:4]] == [None, 11.0, 12.0, 11.0]
    assert avg[9].ma == pytest.approx(12.333333, rel=1e-6)


def test_null_close_counts_as_bar(spark):
    bt = Backtest(bars(spark, SERIES_NULL), TWO_DAY)
    buys = sorted(r.datum // DAY for r in bt.signals().collect() if r.action == "buy")
    sells = sorted(r.datum // DAY for r in bt.signals().collect() if r.action == "sell")
    assert buys == [3, 7, 10] and sells == [8]
    assert trades_of(bt) == [(7, 8, 17.0, 18.0)]


def test_tickers_never_mix(spark):
    both = bars(spark, SERIES_A, "AAA").unionByName(bars(spark, SERIES_NULL, "BBB"))
    bt = Backtest(both, TWO_DAY)
    by_ticker = bt.keyed_report().orderBy("ticker").collect()
    assert [r.ticker for r in by_ticker] == ["AAA", "BBB"]
    assert by_ticker[0].total_transactions == 4 and by_ticker[1].total_transactions == 1


def test_flat_series_has_no_report_row(spark):
    bt = Backtest(bars(spark, [0.1] * 10), TWO_DAY)
    assert bt.trades().count() == 0
    assert bt.report().count() == 0
    assert all(r.action is None for r in bt.signals().collect())


def test_hold_total_truncates_once(spark):
    datums = [i * DAY for i in range(1, 16)]
    datums[5] -= 3600  # bar 6 one hour earlier
    bt = Backtest(bars(spark, SERIES_A, datums=datums), TWO_DAY)
    (rep,) = bt.report().collect()
    assert rep.total_hold_days == 4
    assert rep.avg_hold_days == pytest.approx(1.239583, rel=1e-6)


def test_staged_operators_equal_fused_plan(spark):
    clean = bars(spark, SERIES_A).unionByName(bars(spark, SERIES_NULL, "BBB"))
    bt = Backtest(clean, [Parameter(2, 1.0), Parameter(3, 1.0)])
    strategies = bt.strategies()
    averages = moving_average_sweep(clean, [2, 3])
    positions = ma_position(strategies, averages, clean)
    staged = fill_trades(pair_trades(active_signals(crossover_signals(positions))), strategies, clean)
    assert sorted(staged.collect()) == sorted(bt.trades().collect())
    assert sorted(strategy_report(staged).collect()) == sorted(bt.report().collect())


def test_feature_map_leaves_out_warm_up(spark):
    averages = moving_average_sweep(bars(spark, SERIES_A), [2, 3])
    maps = {r.datum // DAY: r.ma for r in ma_feature_map(averages).collect()}
    assert maps[1] == {} and maps[2] == {2: 11.0} and maps[3] == {2: 12.0, 3: 12.0}


def test_later_bars_never_change_earlier_signals(spark):
    full = Backtest(bars(spark, SERIES_A), TWO_DAY).signals()
    cut = Backtest(bars(spark, SERIES_A[:9]), TWO_DAY).signals()
    early = {r.datum: r.action for r in full.where(F.col("datum") <= 9 * DAY).collect()}
    assert early == {r.datum: r.action for r in cut.collect()}


def test_multiplier_scales_the_close_in_float(spark):
    # 0.1 averaged three times exceeds 0.1 in doubles but not in floats: no false buy.
    bt = Backtest(bars(spark, [0.1, 0.1, 0.1, 0.1]), [Parameter(2, 1.0)])
    assert all(r.above is False or r.above is None for r in bt.positions().collect())


def test_chunked_series_give_the_same_backtest(spark):
    import random

    rng = random.Random(7)
    closes = [round(10 + rng.random() * 5, 2) for _ in range(120)]
    closes[17] = None
    clean = bars(spark, closes, "AAA").unionByName(bars(spark, SERIES_A, "BBB"))
    params = [Parameter(2, 1.0), Parameter(3, 1.05)]
    whole = Backtest(clean, params)
    cut = Backtest(clean, params, chunk_bars=5)
    assert cut.chunk_bars == 5
    assert sorted(cut.signals().collect()) == sorted(whole.signals().collect())
    assert sorted(cut.averages().collect()) == sorted(whole.averages().collect())
    assert sorted(cut.trades().collect()) == sorted(whole.trades().collect())
    assert cut.trades().count() > 10


def test_bar_numbers_come_from_day_offsets(spark):
    from sparkbars.operators.chunks import lay_out_chunks, number_bars

    # Several bars a day, as intraday series have.
    datums = [d * DAY + s for d in range(1, 5) for s in (0, 60, 120)]
    numbered = number_bars(bars(spark, list(range(1, 13)), datums=datums))
    assert [r.bar_no for r in numbered.orderBy("datum").collect()] == list(range(1, 13))
    laid = lay_out_chunks(numbered, lookback=2, lookahead=1, chunk_bars=4).collect()
    by_chunk = {}
    for r in laid:
        by_chunk.setdefault(r._chunk, []).append((r.bar_no, r._core))
    assert sorted(by_chunk[1]) == [(3, False), (4, False), (5, True), (6, True), (7, True), (8, True), (9, False)]
    assert sum(core for rows in by_chunk.values() for _, core in rows) == 12


def test_rows_with_signals_are_kept_for_pairing(spark):
    from sparkbars.operators.grid import Parameter
    from sparkbars.plans.backtest import Backtest

    bt = Backtest(bars(spark, [5, 9, 3, 8, 2, 9, 4]), [Parameter(2, 1.0), Parameter(3, 1.0)])
    kept = bt.active_rows()
    assert kept.storageLevel.useMemory and kept is bt.active_rows()
    assert {row["action"] for row in kept.collect()} == {"buy", "sell"}
    bt.release()
