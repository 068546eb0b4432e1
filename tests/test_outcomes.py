"""Open positions, compounded capital and yearly choices on a few trades worked out by hand."""

import datetime as dt

import pytest

from sparkbars.operators.outcomes import compounded_returns, open_positions, yearly_choices

STRATEGIES = "strategy_id long, ticker string, days int, multiplier float"
TRADES = ("strategy_id long, date_buy_signal long, price_buy float, date_sell_signal long, price_sell float, "
          "formatted_date_sell string")


def noon(year: int, month: int = 6) -> int:
    return int(dt.datetime(year, month, 1, 12, tzinfo=dt.timezone.utc).timestamp())


def trade(strategy: int, bought: int, price_buy, sold: int, price_sell):
    filled = f"{sold}-07-02" if price_sell is not None else None
    return strategy, noon(bought), price_buy, noon(sold, 7), price_sell, filled


def test_every_trade_reinvests_the_whole_capital(spark):
    strategies = spark.createDataFrame([(1, "AAAA", 30, 1.0), (2, "AAAA", 60, 1.0), (3, "BBBB", 30, 1.0)], STRATEGIES)
    trades = spark.createDataFrame([
        trade(1, 2013, 10.0, 2013, 20.0), trade(1, 2014, 20.0, 2014, 15.0), trade(1, 2015, 15.0, 2015, None)], TRADES)
    year = int(365.25 * 86400)
    hold = spark.createDataFrame([("AAAA", year, 0.25)], "ticker string, seconds long, annual_return double")
    rows = {row["strategy_id"]: row for row in compounded_returns(trades, strategies, hold).collect()}
    assert (rows[1]["trades"], rows[1]["end_capital"]) == (2, 15000.0)
    assert rows[1]["annual_return"] == pytest.approx(0.5) and rows[1]["hold_annual_return"] == 0.25
    assert (rows[2]["trades"], rows[2]["end_capital"], rows[2]["annual_return"]) == (0, 10000.0, 0.0)
    assert rows[3]["annual_return"] is None and rows[3]["hold_annual_return"] is None


def test_only_last_buys_are_open(spark):
    signals = spark.createDataFrame(
        [(1, "AAAA", 30, 1.0, 5, "buy", 4.0), (2, "AAAA", 60, 1.0, 6, "sell", 4.0), (3, "AAAA", 100, 1.0, 9, "buy", None)],
        STRATEGIES + ", datum long, action string, next_close float")
    clean = spark.createDataFrame([("AAAA", 6, 4.0), ("AAAA", 8, 7.0), ("AAAA", 9, None)], "ticker string, datum long, close float")
    rows = {row["strategy_id"]: row for row in open_positions(signals, clean).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1]["last_datum"], rows[1]["last_close"], rows[1]["open_revenue"]) == (8, 7.0, 3.0)
    assert rows[3]["price_buy"] is None and rows[3]["open_revenue"] is None


def test_choices_know_only_earlier_years(spark):
    strategies = spark.createDataFrame([(1, "AAAA", 30, 1.0), (2, "AAAA", 60, 1.0)], STRATEGIES)
    trades = spark.createDataFrame([
        trade(1, 2013, 10.0, 2013, 12.0), trade(2, 2013, 10.0, 2013, 12.0),  # a tie: fewer days win
        trade(1, 2014, 10.0, 2014, 9.0), trade(2, 2014, 10.0, 2015, 15.0)], TRADES)
    clean = spark.createDataFrame([("AAAA", noon(year)) for year in (2013, 2014, 2015, 2016)], "ticker string, datum long")
    rows = [tuple(row) for row in yearly_choices(trades, strategies, clean).orderBy("year").collect()]
    assert rows == [
        ("AAAA", 2014, 30, 1.0, 2.0, 1, -1.0, 2.0),
        ("AAAA", 2015, 60, 1.0, 2.0, 0, 0.0, 0.0),  # the sale of 2015 is not known yet
        ("AAAA", 2016, 60, 1.0, 7.0, 0, 0.0, 0.0),
    ]
