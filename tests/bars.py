"""Small hand-made bar series with known answers (all values are made up for the tests)."""

from __future__ import annotations

DAY = 86400

# Series A: closes of bars 1..15; with days = 2 and multiplier 1 it shows every trade outcome.
SERIES_A = [12, 10, 14, 9, 10, 14, 12, 10, 14, 13, 6, 11, 11, 8, 14]
# A series with a NULL close at bar 4.
SERIES_NULL = [10, 12, 8, None, 14, 16, 9, 17, 18, 7]

BAR_DDL = (
    "ticker string, datum bigint, high float, low float, open float, close float, volume bigint, "
    "adjclose float, formatted_date string"
)


def bars(spark, closes, ticker="AAA", datums=None):
    import datetime as dt

    rows = []
    for i, c in enumerate(closes, start=1):
        datum = datums[i - 1] if datums else i * DAY
        day = dt.datetime.fromtimestamp(datum, dt.timezone.utc).strftime("%Y-%m-%d")
        price = None if c is None else float(c)
        rows.append((ticker, datum, price, price, price, price, 100, price, day))
    return spark.createDataFrame(rows, BAR_DDL)
