"""Averages of long and wide-ranging series lose no digit."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sparkbars.operators.decimals import decimal_prices
from sparkbars.operators.indicators import moving_average
from tests.bars import bars


def test_small_prices_after_large_ones_keep_their_average(spark):
    closes = [1_000_000.0] * 1000 + [0.01] * 60
    small = moving_average(bars(spark, closes), 30).orderBy("datum").collect()[-25:]
    assert {row["ma"] for row in small} == {small[0]["close"]}
    exact = decimal_prices(bars(spark, closes), 30).orderBy("datum").collect()[-25:]
    assert {row["ma"] for row in exact} == {Decimal("0.01")}


def test_closes_outside_the_window_change_no_digit(spark):
    draw = random.Random(2)
    closes = [draw.choice([draw.uniform(0.001, 2), draw.uniform(1e4, 1e7), None]) for _ in range(80)]
    other = [draw.uniform(1, 1e9) for _ in range(40)] + closes[40:]
    for average in (moving_average, decimal_prices):
        one, two = ([row["ma"] for row in average(bars(spark, series), 10, chunk_bars=25).orderBy("datum").collect()] for series in (closes, other))
        assert one[50:] == two[50:] and one[:50] != two[:50]


def test_decimal_prices_round_once(spark):
    closes = [23.68, None, 1e15, 0.00005, 0.1, 0.2, 0.2, 7.0, 1234567.8, 3.3333]
    found = decimal_prices(bars(spark, closes), 2).orderBy("datum").collect()
    prices = [None if price is None or price > 1e14 else Decimal(str(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for price in closes]
    assert [row["close"] for row in found] == prices
    expected = []
    for at in range(len(prices)):
        frame = [price for price in prices[max(0, at - 2):at + 1] if price is not None]
        expected.append((sum(frame) / len(frame)).quantize(Decimal("1e-8"), ROUND_HALF_UP) if at and frame else None)
    assert [row["ma"] for row in found] == expected


def test_a_window_has_a_length(spark):
    with pytest.raises(ValueError):
        decimal_prices(bars(spark, [1.0]), 0)
