"""DuckDB statements of the CSV ingest jobs, used to check them."""

from __future__ import annotations

from sparkbars.operators.cleaning import CLEAN_PRICE_BARS_SQL

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

CSV_BARS_SQL = rf"""
WITH typed AS (
    SELECT file_name, line_no,
           trim(upper(regexp_replace(file_name, '(?i)\.csv$', ''))) AS ticker,
           CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(trim(timestamp), '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(trim(high), '{_NUMBER}') THEN TRY_CAST(trim(high) AS FLOAT) END AS high,
           CASE WHEN regexp_full_match(trim(low), '{_NUMBER}') THEN TRY_CAST(trim(low) AS FLOAT) END AS low,
           CASE WHEN regexp_full_match(trim(open), '{_NUMBER}') THEN TRY_CAST(trim(open) AS FLOAT) END AS open,
           CASE WHEN regexp_full_match(trim(close), '{_NUMBER}') THEN TRY_CAST(trim(close) AS FLOAT) END AS close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS BIGINT) END
             AS volume
    FROM csv_daily
), csv_bars AS (
    SELECT ticker, datum, high, low, open, close, volume, adjclose, formatted_date FROM (
        SELECT ticker, CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400 AS datum,
               high, low, open, close, volume, CAST(NULL AS FLOAT) AS adjclose,
               strftime(d, '%Y-%m-%d') AS formatted_date,
               row_number() OVER (PARTITION BY ticker, d ORDER BY line_no) AS rn
        FROM typed WHERE d IS NOT NULL
    ) WHERE rn = 1
)
"""

READ_DAILY_CSV_SQL = CSV_BARS_SQL + "SELECT * FROM csv_bars"

APPEND_NEW_TICKERS_SQL = CSV_BARS_SQL + """
SELECT * FROM csv_bars c WHERE NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = c.ticker)
"""
INGEST_DAILY_CSV_SQL = APPEND_NEW_TICKERS_SQL

UPSERT_PRICE_BARS_SQL = CSV_BARS_SQL + f"""
, clean AS ({CLEAN_PRICE_BARS_SQL})
SELECT ticker, datum, high, low, open, close, volume, adjclose, formatted_date FROM clean
UNION ALL
SELECT * FROM csv_bars c
WHERE NOT EXISTS (SELECT 1 FROM clean s WHERE s.ticker = c.ticker AND s.formatted_date = c.formatted_date)
"""

SOURCE_RECONCILIATION_SQL = CSV_BARS_SQL + f"""
, clean AS ({CLEAN_PRICE_BARS_SQL})
SELECT c.ticker, c.formatted_date, c.close AS csv_close, s.close AS stored_close,
       CAST(c.close AS DOUBLE) - CAST(s.close AS DOUBLE) AS diff,
       CASE WHEN c.close IS NOT NULL AND s.close IS NOT NULL
            THEN abs(CAST(c.close AS DOUBLE) - CAST(s.close AS DOUBLE)) <= 0.005 END AS agree
FROM csv_bars c JOIN clean s ON s.ticker = c.ticker AND s.formatted_date = c.formatted_date
"""
