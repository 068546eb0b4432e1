"""Streamed moving averages against a brute-force replay of the acceptance rule, across a restart."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from sparkbars.streaming import jobs
from sparkbars.streaming.bar_state import accepted_bars, frame_means, running_sums, signal_updates

DAYS = 5
SCHEMA = pa.schema([("ticker", pa.string()), ("datum", pa.int64()), ("close", pa.float32()),
                    ("ingested_at", pa.timestamp("us", tz="UTC"))])


def _made_up_arrivals():
    """Made-up bars: three tickers, with NULL, NaN and negative closes, late rows, exact repeats
    and two versions of one bar loaded at the same instant."""
    rng = np.random.default_rng(11)
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for t, ticker in enumerate(["AAA", "BBB", "CCC"]):
        for j in range(60):
            datum = 1_600_000_000 + j * 86400
            at = base + dt.timedelta(minutes=j, seconds=t)
            close = float(np.float32(rng.uniform(10, 20)))
            if j % 17 == 5:
                close = None
            elif j == 23:
                close = float("nan")
            elif j == 31:
                close = -3.0
            rows.append((ticker, datum, close, at))
            if j == 12:
                rows.append((ticker, datum, close, at))
            if j == 20:
                rows.append((ticker, datum, close + 5.0, at))
            if j == 35:
                rows.append((ticker, datum, None, at))
            if j in (40, 50):
                rows.append((ticker, datum - 10 * 86400, 99.0, at + dt.timedelta(seconds=30)))
    return rows


def _valid(close):
    return close if close is not None and math.isfinite(close) and close > 0 else None


def _expected(rows):
    out = {}
    for ticker in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == ticker]
        mine.sort(key=lambda r: (r[3], r[1], -_valid(r[2]) if _valid(r[2]) is not None else math.inf))
        accepted, last = [], None
        for _, datum, close, _ in mine:
            if last is None or datum > last:
                accepted.append((datum, _valid(close)))
                last = datum
        for k, (datum, close) in enumerate(accepted, start=1):
            ma = None
            if k >= DAYS:
                frame = [c for _, c in accepted[max(0, k - 1 - DAYS):k] if c is not None]
                ma = float(np.float32(sum(frame) / len(frame))) if frame else None
            out[(ticker, datum)] = (close, ma)
    return out


def _write(rows, path):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA)
    pq.write_table(table, path)


def _stream(spark, rows, build):
    """Rows of the streamed result, the arrivals coming in two parts with a restart between them."""
    cut = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=30)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, ckpt = (os.path.join(run, n) for n in ("source", "output", "checkpoint"))
    os.makedirs(source)
    read_schema = "ticker string, datum long, close float, ingested_at timestamp"
    for part, batch in enumerate([[r for r in rows if r[3] < cut], [r for r in rows if r[3] >= cut]]):
        _write(batch, os.path.join(source, f"part-{part}.parquet"))
        stream = spark.readStream.schema(read_schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.run_available(build(stream), out, ckpt)
    return spark.read.parquet(out).collect()


def test_stream_keeps_first_arrivals_across_a_restart(spark):
    rows = _made_up_arrivals()
    no_time = ("AAA", None, 12.0, rows[0][3])
    streamed = _stream(spark, [*rows, no_time], lambda bars: jobs.stream_moving_average(bars, DAYS))
    got = {(r["ticker"], r["datum"]): (r["close"], r["ma"]) for r in streamed}
    want = _expected(rows)
    assert len(streamed) == len(want)
    assert set(got) == set(want)
    for key, (close, ma) in want.items():
        g_close, g_ma = got[key]
        for a, b in ((g_close, close), (g_ma, ma)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6), (key, got[key], want[key])


def test_streamed_signals_equal_a_plain_loop(spark):
    rows, parameters = _made_up_arrivals(), [(DAYS, 1.0), (DAYS, 0.9), (3, 1.1)]
    want = set()
    bars = _expected(rows)
    for ticker in {key[0] for key in bars}:
        series = [(datum, close) for (name, datum), (close, _) in sorted(bars.items()) if name == ticker]
        for days, multiplier in parameters:
            before = None
            for k, (datum, close) in enumerate(series, start=1):
                frame = [c for _, c in series[max(0, k - 1 - days):k] if c is not None]
                above = None
                if k >= days and frame and close is not None:
                    above = bool(np.float32(sum(frame) / len(frame)) > np.float32(close) * np.float32(multiplier))
                if None not in (before, above) and before != above:
                    want.add((ticker, days, float(np.float32(multiplier)), datum, "buy" if above else "sell"))
                before = above
    streamed = _stream(spark, rows, lambda arrivals: jobs.stream_crossover_signals(arrivals, parameters))
    assert len(streamed) == len(want) > 20
    assert {tuple(row) for row in streamed} == want


def test_averages_depend_only_on_their_own_closes():
    closes = np.array([1_000_000.0] * 1000 + [0.01] * 20)
    assert set(frame_means(running_sums(closes), 9, 1011, 10).tolist()) == {float(np.float32(0.01))}
    assert np.isnan(frame_means(running_sums(np.full(30, np.nan)), 30, 0, 10)).all()
    assert np.isnan(frame_means(running_sums(closes), 1020, 0, 10)).tolist() == [True] * 9 + [False] * 1011


class NoState:
    """A ticker's state before its first bars."""
    exists = False

    def update(self, values):
        self.values = values


def test_signals_of_a_batch_are_one_frame():
    closes = [5.0, 9.0, 3.0, 8.0, 2.0, 9.0, 4.0]
    arrived = pd.DataFrame({"ticker": "A", "datum": range(7), "close": closes, "ingested_at": pd.Timestamp("2020-01-01")})
    found = list(signal_updates([(2, 1.0), (3, 1.0)])(("A",), iter([arrived]), NoState()))
    assert len(found) == 1 and set(found[0]["days"]) == {2, 3} and set(found[0]["action"]) == {"buy", "sell"}
    assert list(signal_updates([(50, 1.0)])(("A",), iter([arrived]), NoState())) == []


def test_bars_without_a_loading_time_arrive_last():
    arrived = pd.DataFrame({"datum": [3, 1, 2], "close": [3.0, 1.0, 2.0], "ingested_at": pd.to_datetime([None, "2020-01-02", "2020-01-03"])})
    assert accepted_bars(iter([arrived]), None)[0].tolist() == [1, 2, 3]
