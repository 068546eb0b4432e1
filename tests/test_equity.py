"""The daily worth of trading all tickers by one rule, against a plain loop over the bars."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from sparkbars.operators.equity import equity_curve
from sparkbars.operators.grid import Parameter
from sparkbars.plans import strategy_jobs
from sparkbars.plans.backtest import Backtest
from tests.bars import DAY, bars


def plain_curve(series, signals):
    """Dates with mean worth, tickers held and worth against the peak. ``series``: ticker -> [(datum, close)], signals: {(ticker, datum): action}."""
    day = lambda datum: dt.date(1970, 1, 1) + dt.timedelta(days=datum // DAY)
    worth, held, dates = defaultdict(dict), defaultdict(dict), sorted({day(datum) for rows in series.values() for datum, _ in rows})
    for ticker, rows in series.items():
        money, shares, last, order = 1.0, 0.0, None, None
        for datum, close in rows:
            if close is not None:
                last = close
                if order == "buy" and money:
                    money, shares = 0.0, money / close
                elif order == "sell" and shares:
                    money, shares = shares * close, 0.0
            order = signals.get((ticker, datum))
            worth[ticker][day(datum)], held[ticker][day(datum)] = money + (shares * last if shares else 0), shares > 0
    curve, peak, now, holds = [], 0, dict.fromkeys(series, 1.0), dict.fromkeys(series, False)
    for date in dates:
        for ticker in series:
            now[ticker], holds[ticker] = worth[ticker].get(date, now[ticker]), held[ticker].get(date, holds[ticker])
        mean = sum(now.values()) / len(now)
        peak = max(peak, mean)
        curve.append((date, pytest.approx(mean), sum(holds.values()), pytest.approx(mean / peak)))
    return curve


def made_up_bars(spark, length=90):
    draw = random.Random(6)
    found = None
    for number, ticker in enumerate(["AAA", "BBB", "CCC"]):
        closes = [None if draw.random() < 0.1 else draw.uniform(5, 15) for _ in range(length - 9 * number)]
        datums = [DAY * (10 + 3 * number) + at * DAY // (1 + 2 * number) for at in range(len(closes))]  # several bars a day for some
        one = bars(spark, closes, ticker, datums)
        found = one if found is None else found.unionByName(one)
    return found


def curve_of(clean, rule, chunk_bars=7):
    bt = Backtest(clean, [rule], chunk_bars=chunk_bars)
    rows = equity_curve(clean, bt.orders(), [rule]).orderBy("date").collect()
    return bt, [(row["date"], row["equity"], row["holding"], row["of_peak"]) for row in rows]


def test_equity_equals_a_plain_loop(spark):
    clean = made_up_bars(spark).cache()
    bt, found = curve_of(clean, Parameter(3, 1.0))
    series, signals = defaultdict(list), {(row["ticker"], row["datum"]): row["action"] for row in bt.orders().collect()}
    for row in clean.orderBy("datum").collect():
        series[row["ticker"]].append((row["datum"], row["close"]))
    assert len(signals) > 20 and found == plain_curve(series, signals)


def test_later_bars_change_no_earlier_row(spark):
    clean = made_up_bars(spark).cache()
    cut = 40 * DAY
    _, whole = curve_of(clean, Parameter(3, 1.0))
    _, early = curve_of(clean.where(f"datum < {cut}"), Parameter(3, 1.0))
    assert [tuple(map(pytest.approx, row[1:])) for row in early] == [row[1:] for row in whole[:len(early)]]


def test_stored_tables(spark, sf0001):
    clean = strategy_jobs.load_clean_bars(spark, sf0001)
    series = defaultdict(list)
    for row in clean.orderBy("datum").collect():
        series[row["ticker"]].append((row["datum"], row["close"]))
    rules = strategy_jobs.strategy_grid(spark, sf0001).where("days = 30").select("strategy_id", "ticker")
    actions = strategy_jobs.active_signals(spark, sf0001).join(rules, "strategy_id").collect()
    found = strategy_jobs.portfolio_equity_curve(spark, sf0001).where("days = 30").orderBy("date").collect()
    expected = plain_curve(series, {(row["ticker"], row["datum"]): row["action"] for row in actions})
    assert [(row["date"], row["equity"], row["holding"], row["of_peak"]) for row in found] == expected


def test_rules_side_by_side_equal_each_rule_alone(spark):
    clean, rules = made_up_bars(spark).cache(), [Parameter(3, 1.0), Parameter(5, 1.125)]
    both = equity_curve(clean, Backtest(clean, rules, chunk_bars=7).orders(), rules)
    assert "explode" not in both._jdf.queryExecution().toString()  # bars are not repeated for each rule
    for rule in rules:
        rows = both.where(f"days = {rule.days}").orderBy("date").collect()
        assert [(row["date"], pytest.approx(row["equity"]), row["holding"], pytest.approx(row["of_peak"])) for row in rows] == curve_of(clean, rule)[1]
