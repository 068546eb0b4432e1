"""Per-ticker state for bars arriving on a stream: acceptance, moving averages and signals.

Bars of one ticker reach the state function in chunks and in no particular order inside a
micro-batch, so each call first sorts them by arrival (``ingested_at``, then ``datum``). Rows that
tie on both (two versions of one bar loaded at the same instant) are taken greatest valid close
first, a close that is NULL, NaN, infinite, zero or negative last, so reruns keep the same version.
A bar is accepted only when its datum is later than every datum accepted before for its ticker, so
late, repeated and revised rows are dropped and the first arrived version wins.

The state keeps what the next bar needs and no more: the last accepted datum, the number of
accepted bars, the most recent closes (as many as the longest average needs) and, for signals,
each strategy's previous position. Averages follow the batch definition exactly: NULL before
bar ``d``, then the mean of the non-NULL closes of up to ``d + 1`` bars, computed in double and
rounded to a 32-bit float; positions compare in 32-bit float arithmetic.

All bars of a micro-batch are handled as arrays. An average is the difference of two running sums,
so its cost does not depend on its length. In the arrays, a missing close, average or position is NaN.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from sparkbars.operators.indicators import COARSE, FINE

STATE_SCHEMA = "last_datum long, n long, closes array<double>, positions array<boolean>"


def trusted_closes(closes: pd.Series) -> np.ndarray:
    """Closes as doubles, NaN where they are missing, infinite or not positive."""
    values = pd.to_numeric(closes, errors="coerce").to_numpy(np.float64, na_value=np.nan)
    return np.where(np.isfinite(values) & (values > 0), values, np.nan)


def accepted_bars(frames: Iterator[pd.DataFrame], last_datum: int | None) -> tuple[np.ndarray, np.ndarray]:
    """``datum`` and close of the bars that are later than every bar before them, in order of arrival."""
    parts = list(frames)
    bars = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    closes = trusted_closes(bars["close"])
    # Among exact arrival ties the greatest valid close comes first and a missing one last.
    datum = bars["datum"].to_numpy(np.int64)
    order = np.lexsort((np.where(np.isnan(closes), np.inf, -closes), datum, bars["ingested_at"].to_numpy("datetime64[ns]")))
    datum = datum[order]
    latest = np.maximum.accumulate(datum)
    later = np.concatenate([[True], datum[1:] > latest[:-1]])
    if last_datum is not None:
        later &= datum > last_datum
    return datum[later], closes[order][later]


def running_sums(closes: np.ndarray) -> np.ndarray:
    """Sums and number of the closes before each place: three rows of exact sums, then the count.

    Prices are split by size as in the batch averages, so no digit of a small price is lost after large ones.
    """
    present = ~np.isnan(closes)
    price = np.where(present, closes, 0.0)
    coarse = np.floor(price / COARSE) * COARSE
    fine = np.floor((price - coarse) / FINE) * FINE
    rows = np.stack([coarse, fine, price - coarse - fine, present])
    return np.concatenate([np.zeros((4, 1)), np.cumsum(rows, axis=1)], axis=1)


def frame_means(sums: np.ndarray, fresh: int, seen: int, days: int) -> np.ndarray:
    """Averages of length ``days`` at the last ``fresh`` closes of ``sums``, ``seen`` bars having come before these."""
    ends = np.arange(sums.shape[1] - fresh, sums.shape[1])
    coarse, fine, rest, count = sums[:, ends] - sums[:, np.maximum(ends - days - 1, 0)]
    known = (count > 0) & (seen + 1 + np.arange(fresh) >= days)
    return np.where(known, (coarse + fine + rest) / np.maximum(count, 1), np.nan).astype(np.float32)


def _advance(frames: Iterator[pd.DataFrame], state, keep: int):
    """Accepted bars of a micro-batch, running sums up to them, and the state without positions before and after."""
    last_datum, seen, closes = state.get[:3] if state.exists else (None, 0, [])
    datum, fresh = accepted_bars(frames, last_datum)
    closes = np.concatenate([np.array(closes, np.float64), fresh])
    after = (int(datum[-1]) if len(datum) else last_datum, seen + len(datum), closes[-keep:].tolist())
    return datum, fresh, running_sums(closes), seen, after


def moving_average_updates(days: int):
    """State function for ``applyInPandasWithState``: one output row per accepted bar."""

    def update(key, frames, state):
        datum, closes, sums, seen, after = _advance(frames, state, keep=days + 1)
        state.update((*after, []))
        yield pd.DataFrame({"ticker": key[0], "datum": datum, "close": closes.astype(np.float32),
                            "ma": frame_means(sums, len(datum), seen, days)})

    return update


def crossings(above: np.ndarray, before: float) -> tuple[np.ndarray, np.ndarray]:
    """Places where a position turns from below to above and the other way, ``before`` being the one before the first."""
    previous = np.concatenate([[before], above[:-1]])
    return np.flatnonzero((previous == 0) & (above == 1)), np.flatnonzero((previous == 1) & (above == 0))


def signal_updates(parameters: Sequence[tuple[int, float]]):
    """State function emitting buy and sell signals for each (days, multiplier) of a ticker."""
    lengths = sorted({days for days, _ in parameters})

    def update(key, frames, state):
        positions = list(state.get[3]) if state.exists else [None] * len(parameters)
        datum, closes, sums, seen, after = _advance(frames, state, keep=lengths[-1] + 1)
        found = []
        if len(datum):
            close = closes.astype(np.float32)
            means = {days: frame_means(sums, len(datum), seen, days) for days in lengths}
            for at, (days, multiplier) in enumerate(parameters):
                unknown = np.isnan(means[days]) | np.isnan(close)
                above = np.where(unknown, np.nan, means[days] > close * np.float32(multiplier))
                before = np.nan if positions[at] is None else float(positions[at])
                for action, places in zip(("buy", "sell"), crossings(above, before)):
                    if len(places):
                        found.append((days, multiplier, action, datum[places]))
                positions[at] = None if np.isnan(above[-1]) else bool(above[-1])
        state.update((*after, positions))
        if found:  # one frame for all strategies: making a frame costs more than filling it
            *names, places = zip(*found)
            days, multiplier, action = (np.repeat(np.array(values), [len(at) for at in places]) for values in names)
            yield pd.DataFrame({"ticker": key[0], "days": days.astype(np.int32), "multiplier": multiplier.astype(np.float32),
                                "datum": np.concatenate(places), "action": action.astype(object)})

    return update
