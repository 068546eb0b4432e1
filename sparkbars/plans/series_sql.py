"""DuckDB statements of the series, calendar, quality and surge jobs, used to check them.

They run over views named like the stored tables and follow each job's definition directly
(ordered windows, self-joins), the way one would write them by hand on a single machine.
"""

from __future__ import annotations

from sparkbars.operators.cleaning import CLEAN_PRICE_BARS_SQL

CLEAN = f"WITH clean AS ({CLEAN_PRICE_BARS_SQL})\n"

CLEAN_PRICE_BARS_CHECK_SQL = CLEAN + "SELECT * FROM clean"
REFRESH_TABLE_SQL = CLEAN_PRICE_BARS_CHECK_SQL

MOVING_AVERAGE_30_SQL = CLEAN + """
SELECT ticker, datum, close,
       CASE WHEN row_number() OVER w >= 30
            THEN CAST(avg(close) OVER (w ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS FLOAT) END AS ma
FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY datum)
"""

DECIMAL_PRICES_SQL = CLEAN + """
, decimals AS (
    SELECT ticker, datum, TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(18, 4)) AS high, TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(18, 4)) AS low,
           TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(18, 4)) AS open, TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(18, 4)) AS close,
           TRY_CAST(CAST(adjclose AS VARCHAR) AS DECIMAL(18, 4)) AS adjclose
    FROM clean),
frames AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datum) AS bar_no,
           sum(CAST(close * 10000 AS HUGEINT)) OVER w AS units, CAST(count(close) OVER w AS HUGEINT) AS n
    FROM decimals WINDOW w AS (PARTITION BY ticker ORDER BY datum ROWS BETWEEN 30 PRECEDING AND CURRENT ROW))
SELECT ticker, datum, high, low, open, close, adjclose,
       CASE WHEN bar_no >= 30 AND n > 0
            THEN CAST((20000 * units + n) // (2 * n) AS DECIMAL(30, 0)) * CAST(0.00000001 AS DECIMAL(8, 8)) END AS ma
FROM frames
"""

PRICE_RANGE_2015_SQL = CLEAN + """
SELECT ticker, datum, high, low, open, close, volume, adjclose, formatted_date
FROM clean WHERE datum >= 1420070400 AND datum < 1451606400
"""

TICKER_SUMMARY_SQL = CLEAN + """
SELECT ticker, count(*) AS num_bars, min(datum) AS first_datum, max(datum) AS last_datum,
       arg_min(formatted_date, datum) AS first_date, arg_max(formatted_date, datum) AS last_date
FROM clean GROUP BY ticker
"""

_RESAMPLE = """
SELECT ticker,
       first(datum ORDER BY datum) AS datum,
       max(high) AS high, min(low) AS low,
       first(open ORDER BY datum) AS open,
       last(close ORDER BY datum) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       last(adjclose ORDER BY datum) AS adjclose,
       first(formatted_date ORDER BY datum) AS formatted_date
FROM clean {where}
GROUP BY ticker, {period}
"""
RESAMPLE_WEEKLY_SQL = CLEAN + _RESAMPLE.format(where="", period="date_trunc('week', CAST(formatted_date AS DATE))")
INTRADAY_TO_DAILY_SQL = CLEAN + _RESAMPLE.format(where="WHERE ticker = '^BMI'", period="formatted_date")

BAR_OFFSETS_SQL = CLEAN + """
SELECT ticker, datum, CAST(row_number() OVER w AS INTEGER) AS bar_no, lag(datum) OVER w AS prev_datum,
       lag(close, 5) OVER w AS close_back_5, lead(open) OVER w AS next_open, lead(close) OVER w AS next_close
FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY datum)
"""

DAILY_LOG_RETURNS_SQL = CLEAN + """
SELECT ticker, datum, ln(close) - ln(lag(close) OVER w) AS log_return, datum - lag(datum) OVER w AS seconds
FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY datum)
"""

RESCALE_SERIES_SQL = CLEAN + """
, b AS (
    SELECT ticker, min(datum) AS t0, max(datum) AS t1, min(ln(close)) AS l0, max(ln(close)) AS l1
    FROM clean WHERE close IS NOT NULL GROUP BY ticker
)
SELECT c.ticker, c.datum,
       CASE WHEN t1 <> t0 THEN CAST((c.datum - t0) * 800 // (t1 - t0) AS INTEGER) END AS x,
       CASE WHEN l1 <> l0 THEN CAST(floor((ln(c.close) - l0) * 600 / (l1 - l0)) AS INTEGER) END AS y
FROM clean c JOIN b USING (ticker) WHERE c.close IS NOT NULL
"""

BUY_AND_HOLD_SQL = CLEAN + """
, e AS (
    SELECT ticker, arg_min(formatted_date, datum) AS start_date, arg_max(formatted_date, datum) AS end_date,
           arg_min(close, datum) AS start_close, arg_max(close, datum) AS end_close,
           max(datum) - min(datum) AS seconds, min(datum) AS start_datum, max(datum) AS end_datum
    FROM clean WHERE close IS NOT NULL GROUP BY ticker
), hold AS (
    SELECT *, CASE WHEN seconds <> 0
                   THEN exp((ln(end_close) - ln(start_close)) / seconds * 365.25 * 86400) - 1 END AS annual_return
    FROM e
)
"""
BUY_AND_HOLD_RETURNS_SQL = BUY_AND_HOLD_SQL + (
    "SELECT ticker, start_date, end_date, start_close, end_close, seconds, annual_return FROM hold")
ANNUALIZED_RETURN_SQL = BUY_AND_HOLD_SQL + "SELECT ticker, annual_return FROM hold"

BENCHMARK_RELATIVE_RETURN_SQL = BUY_AND_HOLD_SQL + """
, bench AS (SELECT datum, close FROM clean WHERE ticker = '^BMI' AND close IS NOT NULL)
SELECT h.ticker, ln(h.end_close) - ln(h.start_close) AS ticker_return,
       ln((SELECT arg_max(close, datum) FROM bench WHERE datum <= h.end_datum))
         - ln((SELECT arg_max(close, datum) FROM bench WHERE datum <= h.start_datum)) AS bench_return,
       (ln(h.end_close) - ln(h.start_close))
         - (ln((SELECT arg_max(close, datum) FROM bench WHERE datum <= h.end_datum))
            - ln((SELECT arg_max(close, datum) FROM bench WHERE datum <= h.start_datum))) AS excess
FROM hold h WHERE h.ticker <> '^BMI'
"""

CALENDAR_SQL = CLEAN + """
, dates AS (SELECT formatted_date, min(datum) AS datum FROM clean GROUP BY formatted_date)
, calendar AS (
    SELECT formatted_date, datum,
           CAST((SELECT count(*) FROM dates d2 WHERE d2.datum <= d.datum) - 1
                - (SELECT count(*) FROM dates d3 WHERE d3.datum < 1422887400) AS INTEGER) AS day_index
    FROM dates d
)
"""
TRADING_CALENDAR_SQL = CALENDAR_SQL + "SELECT * FROM calendar"
CALENDAR_BOUNDS_SQL = CALENDAR_SQL + """
SELECT CAST(count(*) FILTER (WHERE datum < 1422887400) AS BIGINT) AS n_before, max(day_index) AS end_time
FROM calendar
"""
TRADING_DAY_GAPS_SQL = CALENDAR_SQL + """
, spans AS (
    SELECT ticker, count(DISTINCT formatted_date) AS present, min(formatted_date) AS f, max(formatted_date) AS l
    FROM clean GROUP BY ticker
)
SELECT s.ticker, CAST(s.present AS BIGINT) AS present,
       CAST((SELECT count(*) FROM calendar c WHERE c.formatted_date BETWEEN s.f AND s.l) - s.present AS BIGINT)
         AS missing
FROM spans s
"""

BAR_QUALITY_REPORT_SQL = """
WITH per_key AS (
    SELECT ticker, datum, count(*) AS n, count(DISTINCT (high, low, open, close, volume, adjclose,
                                                           formatted_date, ingested_at)) AS d
    FROM price_bars GROUP BY ticker, datum
), keys AS (
    SELECT ticker, sum(n) AS n, sum(d) AS d, count(*) FILTER (WHERE d >= 2) AS revised FROM per_key GROUP BY ticker
), rows_ AS (
    SELECT ticker,
           count(*) FILTER (WHERE close IS NULL) AS null_close,
           count(*) FILTER (WHERE isnan(close) OR isinf(close) OR close <= 0) AS bad_close,
           count(*) FILTER (WHERE high < low) AS high_below_low,
           count(*) FILTER (WHERE epoch_us(ingested_at) > (datum + 259200) * 1000000) AS late_rows
    FROM price_bars GROUP BY ticker
)
SELECT k.ticker, CAST(k.n AS BIGINT) AS rows, CAST(k.n - k.d AS BIGINT) AS repeated_rows,
       CAST(k.revised AS BIGINT) AS revised_keys, CAST(r.null_close AS BIGINT) AS null_close,
       CAST(r.bad_close AS BIGINT) AS bad_close, CAST(r.high_below_low AS BIGINT) AS high_below_low,
       CAST(r.late_rows AS BIGINT) AS late_rows
FROM keys k JOIN rows_ r USING (ticker)
"""

LATE_BAR_REPORT_SQL = """
SELECT DISTINCT ticker, datum, ingested_at,
       CAST(floor(epoch_us(ingested_at) / 1000000) AS BIGINT) - datum AS delay_seconds
FROM price_bars WHERE epoch_us(ingested_at) > (datum + 259200) * 1000000
"""

SURGE_SQL = CLEAN + """
, bars AS (
    SELECT ticker, datum, close, row_number() OVER (PARTITION BY ticker ORDER BY datum) AS n
    FROM clean WHERE close IS NOT NULL AND ticker <> '^BMI'
), starts AS (
    SELECT i.ticker, min(i.n) AS n0
    FROM bars i JOIN bars j ON j.ticker = i.ticker AND j.n > i.n AND j.n <= i.n + 250
    WHERE CAST(j.close AS DOUBLE) >= 5 * CAST(i.close AS DOUBLE)
    GROUP BY i.ticker
), surges AS (
    SELECT s.ticker, i.datum AS start_datum,
           arg_max(j.datum, (j.close, -j.datum)) AS peak_datum,
           CAST(max(j.close) AS DOUBLE) / CAST(i.close AS DOUBLE) AS ratio
    FROM starts s JOIN bars i ON i.ticker = s.ticker AND i.n = s.n0
    JOIN bars j ON j.ticker = s.ticker AND j.n > s.n0 AND j.n <= s.n0 + 250
    GROUP BY s.ticker, i.datum, i.close
)
"""
SURGE_EVENTS_SQL = SURGE_SQL + "SELECT * FROM surges"

SURGE_CHARACTERISTICS_SQL = SURGE_SQL + """
, returns AS (
    SELECT ticker, datum, volume, n, ln(CAST(close AS DOUBLE)) AS ln_close,
           ln(CAST(close AS DOUBLE)) - lag(ln(CAST(close AS DOUBLE))) OVER (PARTITION BY ticker ORDER BY n) AS r
    FROM (SELECT b.*, c.volume FROM bars b JOIN clean c USING (ticker, datum))
), traits AS (
    SELECT ticker, datum, n, ln_close, ln_close - lag(ln_close, 60) OVER w AS return_60,
           stddev_samp(r) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS volatility_60,
           volume / nullif(avg(volume) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) AS volume_ratio
    FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY n)
), long AS (
    UNPIVOT (SELECT t.*, start_datum FROM traits t LEFT JOIN surges USING (ticker) WHERE n > 60)
    ON ln_close, return_60, volatility_60, volume_ratio INTO NAME trait VALUE v
), measured AS (
    SELECT trait, count(v) FILTER (datum = start_datum) AS surge_bars, avg(v) FILTER (datum = start_datum) AS surge_mean,
           count(v) FILTER (start_datum IS NULL) AS other_bars, avg(v) FILTER (start_datum IS NULL) AS other_mean,
           stddev_samp(v) FILTER (start_datum IS NULL) AS spread
    FROM long GROUP BY trait
)
SELECT trait, surge_bars, surge_mean, other_bars, other_mean, (surge_mean - other_mean) / nullif(spread, 0) AS difference FROM measured
"""

SURGE_CONTEXT_SQL = SURGE_SQL + """
, calendar AS (
    SELECT formatted_date, row_number() OVER (ORDER BY formatted_date) AS day_index
    FROM (SELECT DISTINCT strftime(make_timestamp(datum * 1000000), '%Y-%m-%d') AS formatted_date FROM clean)
), daily AS (
    SELECT ticker, strftime(make_timestamp(datum * 1000000), '%Y-%m-%d') AS formatted_date, arg_max_null(close, datum) AS close
    FROM clean GROUP BY ALL
), spans AS (
    SELECT s.ticker, a.day_index - 60 AS first_day, b.day_index + 60 AS last_day
    FROM surges s JOIN calendar a ON a.formatted_date = strftime(make_timestamp(start_datum * 1000000), '%Y-%m-%d')
    JOIN calendar b ON b.formatted_date = strftime(make_timestamp(peak_datum * 1000000), '%Y-%m-%d')
), shown AS (
    SELECT s.ticker, CASE WHEN d.ticker = '^BMI' THEN 'benchmark' ELSE 'share' END AS series, c.day_index, formatted_date, close
    FROM spans s JOIN calendar c ON c.day_index BETWEEN first_day AND last_day JOIN daily d USING (formatted_date)
    WHERE d.ticker IN (s.ticker, '^BMI')
)
SELECT ticker, series, formatted_date, close,
       CAST(close AS DOUBLE) / first_value(close IGNORE NULLS) OVER (PARTITION BY ticker, series ORDER BY day_index
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS rel
FROM shown
"""

_LISTED = r"""
, listed_rows AS (
    SELECT upper(trim(symbol)) AS symbol, trim(name) AS name,
           CASE WHEN trim(sector) <> '' THEN trim(sector) END AS sector,
           CASE WHEN trim(industry) <> '' THEN trim(industry) END AS industry,
           CASE WHEN regexp_full_match(trim(last_sale), '\$\s*([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(replace(regexp_extract(trim(last_sale), '([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)', 1), ',', '')
                              AS DOUBLE) END AS last_sale,
           CASE WHEN regexp_full_match(trim(market_cap), '\$\s*([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)\s*[BMbm]?')
                THEN TRY_CAST(replace(regexp_extract(trim(market_cap), '([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)', 1), ',', '')
                              AS DOUBLE)
                     * CASE upper(regexp_extract(trim(market_cap), '([BMbm])$', 1))
                         WHEN 'B' THEN 1e9 WHEN 'M' THEN 1e6 ELSE 1 END END AS market_cap,
           TRY_CAST(trim(ipo_year) AS INTEGER) AS ipo_year
    FROM listings WHERE upper(trim(symbol)) <> ''
), listed AS (
    SELECT symbol, name, sector, industry, last_sale, market_cap, ipo_year FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY name NULLS FIRST, sector NULLS FIRST,
               industry NULLS FIRST, last_sale NULLS FIRST, market_cap NULLS FIRST, ipo_year NULLS FIRST) AS rn
        FROM listed_rows) WHERE rn = 1
)
"""

READ_TICKER_LIST_SQL = "WITH _none AS (SELECT 1)" + _LISTED + "SELECT * FROM listed"

LISTING_SYMBOL_CONFLICTS_SQL = """
SELECT upper(trim(symbol)) AS symbol,
       CAST(count(DISTINCT (symbol, name, last_sale, market_cap, ipo_year, sector, industry)) AS BIGINT) AS versions,
       CAST(count(DISTINCT trim(name)) AS BIGINT) AS names
FROM listings WHERE upper(trim(symbol)) <> ''
GROUP BY upper(trim(symbol))
HAVING count(DISTINCT (symbol, name, last_sale, market_cap, ipo_year, sector, industry)) >= 2
"""

SECTOR_BUY_AND_HOLD_SQL = BUY_AND_HOLD_SQL + _LISTED + """
SELECT l.sector, CAST(count(h.annual_return) AS BIGINT) AS tickers, avg(h.annual_return) AS mean_return,
       median(h.annual_return) AS median_return
FROM hold h JOIN listed l ON l.symbol = h.ticker
GROUP BY l.sector
"""

UNIVERSE_COVERAGE_SQL = CLEAN + _LISTED + """
, priced AS (SELECT ticker, count(*) AS n FROM clean GROUP BY ticker)
SELECT coalesce(l.symbol, p.ticker) AS ticker, l.symbol IS NOT NULL AS listed, p.ticker IS NOT NULL AS priced,
       CAST(coalesce(p.n, 0) AS BIGINT) AS num_bars
FROM listed l FULL OUTER JOIN priced p ON p.ticker = l.symbol
"""

# Per-bar surge features and labels, written with plain window frames over whole tickers.
SURGE_FEATURES_SQL = CLEAN + """
, bars AS (
    SELECT ticker, datum, close, ln(CAST(close AS DOUBLE)) AS lc,
           ln(1 + CAST(greatest(volume, 0) AS DOUBLE)) AS lv
    FROM clean WHERE close IS NOT NULL AND ticker <> '^BMI'
), steps AS (
    SELECT *, lc - lag(lc, 1) OVER (PARTITION BY ticker ORDER BY datum) AS r1,
           row_number() OVER (PARTITION BY ticker ORDER BY datum) AS bar_no
    FROM bars
), feats AS (
    SELECT ticker, datum,
           lc - lag(lc, 5) OVER w AS ret_5,
           lc - lag(lc, 20) OVER w AS ret_20,
           lc - lag(lc, 60) OVER w AS ret_60,
           coalesce(stddev_samp(r1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS vol_20,
           coalesce(lv - avg(lv) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS volume_surprise,
           lc - max(lc) OVER (w ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS off_high,
           lc - min(lc) OVER (w ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS off_low,
           lc AS log_close,
           CASE WHEN CAST(max(close) OVER (w ROWS BETWEEN 1 FOLLOWING AND 250 FOLLOWING) AS DOUBLE)
                     >= 5.0 * CAST(close AS DOUBLE) THEN 1 ELSE 0 END AS label,
           lead(datum, 250) OVER w AS horizon_end,
           bar_no
    FROM steps
    WINDOW w AS (PARTITION BY ticker ORDER BY datum)
), listed AS (""" + READ_TICKER_LIST_SQL + """)
SELECT f.ticker, f.datum, ret_5, ret_20, ret_60, vol_20, volume_surprise, off_high, off_low, log_close,
       label, horizon_end, coalesce(nullif(trim(l.sector), ''), 'unknown') AS sector
FROM feats f LEFT JOIN listed l ON l.symbol = f.ticker
WHERE bar_no > 60
"""
