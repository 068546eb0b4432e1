"""Windows run over small chunks with halos give the same rows as windows over whole tickers."""

import pytest

from sparkbars.operators import indicators, series, surges, trades
from sparkbars.operators.chunks import lay_out_chunks, number_bars
from sparkbars.plans import series_sql
from sparkbars.plans.strategy_jobs import load_clean_bars
from tests.bars import DAY, bars
from tests.compare import assert_same_rows, duckdb_rows

NEXT_BAR_SQL = series_sql.CLEAN + """
SELECT ticker, datum,
       lead(close) OVER (PARTITION BY ticker ORDER BY datum) AS next_close,
       lead(formatted_date) OVER (PARTITION BY ticker ORDER BY datum) AS next_date
FROM clean
"""

CASES = [
    ("bar_offsets", lambda clean: series.bar_offsets(clean, chunk_bars=7), series_sql.BAR_OFFSETS_SQL),
    ("daily_log_returns", lambda clean: series.daily_log_returns(clean, chunk_bars=7),
     series_sql.DAILY_LOG_RETURNS_SQL),
    ("moving_average", lambda clean: indicators.moving_average(clean, 30, chunk_bars=31),
     series_sql.MOVING_AVERAGE_30_SQL),
    ("surge_events", lambda clean: surges.surge_events(clean, chunk_bars=250), series_sql.SURGE_EVENTS_SQL),
    ("next_bar", lambda clean: trades.with_next_bar(clean, chunk_bars=7), NEXT_BAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_chunks_equal_whole_series(spark, sf001, name, job, sql):
    got = job(load_clean_bars(spark, sf001))
    assert_same_rows(got, duckdb_rows(sql, sf001), rel=1e-6)


def test_daily_bars_share_spans(spark):
    numbered = number_bars(bars(spark, list(range(1, 201)), datums=[DAY * at for at in range(200)]))
    assert [row["bar_no"] for row in numbered.orderBy("datum").collect()] == list(range(1, 201))
    assert numbered.select("_span").distinct().count() == 7
