"""DuckDB statements of the backtest jobs, written from their definitions.

They run over views named like the stored tables (``price_bars``, ``strategy_params``) and are
used only to check the Spark jobs. Each is a plain statement, window by window, the way one would
write the backtest by hand in SQL.
"""

from __future__ import annotations

from sparkbars.operators.cleaning import CLEAN_PRICE_BARS_SQL


def _grid(include_inactive: bool) -> str:
    active = "" if include_inactive else "WHERE active"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY t.ticker, p.days, p.multiplier) AS BIGINT) AS strategy_id,
       t.ticker, p.days, p.multiplier
FROM (SELECT DISTINCT ticker FROM clean) t
CROSS JOIN (SELECT DISTINCT days, multiplier FROM strategy_params {active}) p
"""


WEEKLY_BARS_SQL = """
SELECT ticker,
       first(datum ORDER BY datum) AS datum,
       max(high) AS high, min(low) AS low,
       first(open ORDER BY datum) AS open,
       last(close ORDER BY datum) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       last(adjclose ORDER BY datum) AS adjclose,
       first(formatted_date ORDER BY datum) AS formatted_date
FROM clean_daily
GROUP BY ticker, date_trunc('week', CAST(formatted_date AS DATE))
"""


def _stages(include_inactive: bool = False, weekly: bool = False) -> str:
    if weekly:
        bars = f"clean_daily AS ({CLEAN_PRICE_BARS_SQL}),\nclean AS ({WEEKLY_BARS_SQL}),"
    else:
        bars = f"clean AS ({CLEAN_PRICE_BARS_SQL}),"
    return f"""
WITH {bars}
strategies AS ({_grid(include_inactive)}),
mov_avg AS (
    SELECT c.ticker, c.datum, l.days,
           CASE WHEN row_number() OVER (PARTITION BY c.ticker, l.days ORDER BY c.datum) >= l.days
                THEN CAST(avg(c.close) OVER (PARTITION BY c.ticker, l.days ORDER BY c.datum
                                             ROWS BETWEEN l.days PRECEDING AND CURRENT ROW) AS FLOAT)
           END AS ma
    FROM clean c CROSS JOIN (SELECT DISTINCT days FROM strategies) l
),
positions AS (
    SELECT s.strategy_id, s.ticker, s.days, s.multiplier, c.datum, c.close, c.formatted_date, m.ma,
           m.ma > c.close * s.multiplier AS above
    FROM strategies s
    JOIN mov_avg m ON m.ticker = s.ticker AND m.days = s.days
    JOIN clean c ON c.ticker = m.ticker AND c.datum = m.datum
),
signals AS (
    SELECT strategy_id, datum,
           CASE WHEN prev_above = FALSE AND above = TRUE THEN 'buy'
                WHEN prev_above = TRUE AND above = FALSE THEN 'sell' END AS action
    FROM (SELECT *, lag(above) OVER (PARTITION BY strategy_id ORDER BY datum) AS prev_above FROM positions)
),
active AS (SELECT * FROM signals WHERE action IS NOT NULL),
pairs AS (
    SELECT strategy_id, prev_datum AS date_buy_signal, datum AS date_sell_signal
    FROM (SELECT *, lag(datum) OVER w AS prev_datum, lag(action) OVER w AS prev_action
          FROM active WINDOW w AS (PARTITION BY strategy_id ORDER BY datum))
    WHERE action = 'sell' AND prev_action = 'buy'
),
next_bar AS (
    SELECT ticker, datum, lead(close) OVER w AS next_close, lead(formatted_date) OVER w AS next_date
    FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY datum)
),
trades AS (
    SELECT p.strategy_id, p.date_buy_signal, b.next_close AS price_buy, b.next_date AS formatted_date_buy,
           p.date_sell_signal, s2.next_close AS price_sell, s2.next_date AS formatted_date_sell
    FROM pairs p JOIN strategies s USING (strategy_id)
    LEFT JOIN next_bar b ON b.ticker = s.ticker AND b.datum = p.date_buy_signal
    LEFT JOIN next_bar s2 ON s2.ticker = s.ticker AND s2.datum = p.date_sell_signal
),
report AS (
    SELECT strategy_id,
           CAST(count(*) AS BIGINT) AS total_transactions,
           CAST(count(*) FILTER (WHERE price_sell > price_buy) AS BIGINT) AS winning,
           CAST(count(*) FILTER (WHERE price_sell < price_buy) AS BIGINT) AS losing,
           CAST(count(*) FILTER (WHERE price_sell = price_buy) AS BIGINT) AS nothing,
           avg(ln(price_sell) - ln(price_buy)) FILTER (WHERE price_sell > price_buy) AS avg_win_ln,
           avg(ln(price_sell) - ln(price_buy)) FILTER (WHERE price_sell < price_buy) AS avg_lose_ln,
           sum(CAST(price_sell - price_buy AS DOUBLE)) AS naive_revenue,
           avg(date_sell_signal - date_buy_signal) / 86400 AS avg_hold_days,
           CAST(sum(date_sell_signal - date_buy_signal) // 86400 AS BIGINT) AS total_hold_days,
           avg(CAST(price_sell - price_buy AS DOUBLE)) FILTER (WHERE price_sell > price_buy) AS avg_win,
           avg(CAST(price_sell - price_buy AS DOUBLE)) FILTER (WHERE price_sell < price_buy) AS avg_lose
    FROM trades GROUP BY strategy_id
),
keyed_report AS (
    SELECT s.strategy_id, s.ticker, s.days, s.multiplier, r.total_transactions, r.winning, r.losing,
           r.nothing, r.avg_win_ln, r.avg_lose_ln, r.naive_revenue, r.avg_hold_days, r.total_hold_days
    FROM report r JOIN strategies s USING (strategy_id)
)
"""


STAGES_SQL = _stages()

BACKTEST_REPORT_SQL = STAGES_SQL + "SELECT * FROM keyed_report"
MULTIPLIER_SWEEP_REPORT_SQL = _stages(include_inactive=True) + "SELECT * FROM keyed_report"
WEEKLY_BACKTEST_REPORT_SQL = _stages(weekly=True) + "SELECT * FROM keyed_report"
STRATEGY_GRID_SQL = STAGES_SQL + "SELECT * FROM strategies"
MOVING_AVERAGE_SWEEP_SQL = STAGES_SQL + "SELECT * FROM mov_avg"
MA_POSITION_SQL = STAGES_SQL + "SELECT strategy_id, ticker, datum, close, ma, above FROM positions"
STRATEGY_BARS_SQL = STAGES_SQL + (
    "SELECT strategy_id, ticker, days, multiplier, datum, close, formatted_date, ma FROM positions")
CROSSOVER_SIGNALS_SQL = STAGES_SQL + "SELECT * FROM signals"
ACTIVE_SIGNALS_SQL = STAGES_SQL + "SELECT * FROM active"
PAIR_TRADES_SQL = STAGES_SQL + "SELECT * FROM pairs"
FILL_TRADES_SQL = STAGES_SQL + "SELECT * FROM trades"
STRATEGY_REPORT_SQL = STAGES_SQL + (
    "SELECT strategy_id, total_transactions, winning, losing, nothing, avg_win_ln, avg_lose_ln, "
    "naive_revenue, avg_hold_days, total_hold_days FROM report")
MA_FEATURE_MAP_SQL = STAGES_SQL + """
SELECT ticker, datum,
       map_from_entries(coalesce(list(struct_pack(k := days, v := ma) ORDER BY days)
                                 FILTER (WHERE ma IS NOT NULL), [])) AS ma
FROM mov_avg GROUP BY ticker, datum
"""
TRADE_METRICS_SQL = STAGES_SQL + """
SELECT strategy_id, date_buy_signal,
       CASE WHEN price_sell > price_buy THEN 'win' WHEN price_sell < price_buy THEN 'loss'
            WHEN price_sell = price_buy THEN 'flat' END AS outcome,
       CAST(price_sell - price_buy AS DOUBLE) AS diff,
       CASE WHEN price_buy > 0 AND price_sell > 0 THEN ln(price_sell) - ln(price_buy) END AS log_return,
       date_sell_signal - date_buy_signal AS hold_seconds
FROM trades
"""
TRADE_ANNUALIZED_RETURNS_SQL = STAGES_SQL + """
SELECT strategy_id, date_buy_signal, date_sell_signal - date_buy_signal AS seconds,
       CASE WHEN date_sell_signal - date_buy_signal <> 0 AND price_buy > 0 AND price_sell > 0
            THEN exp((ln(price_sell) - ln(price_buy)) / (date_sell_signal - date_buy_signal)
                     * 365.25 * 86400) - 1 END AS annual_return
FROM trades
"""
STRATEGY_SCORECARD_SQL = STAGES_SQL + """
, counts AS (SELECT ticker, count(*) AS num_days FROM clean GROUP BY ticker)
SELECT strategy_id, metric, value
FROM (
    SELECT r.strategy_id,
           CAST(total_transactions AS DOUBLE) AS total_transactions, CAST(winning AS DOUBLE) AS winning,
           CAST(losing AS DOUBLE) AS losing, CAST(nothing AS DOUBLE) AS nothing,
           avg_win_ln, avg_lose_ln, naive_revenue, avg_hold_days,
           CAST(total_hold_days AS DOUBLE) AS total_hold_days, avg_win, avg_lose,
           CAST(c.num_days AS DOUBLE) AS num_days
    FROM report r JOIN strategies s USING (strategy_id) LEFT JOIN counts c ON c.ticker = s.ticker
)
UNPIVOT INCLUDE NULLS (value FOR metric IN (total_transactions, winning, losing, nothing, avg_win_ln,
    avg_lose_ln, naive_revenue, avg_hold_days, total_hold_days, avg_win, avg_lose, num_days))
"""
OPEN_POSITIONS_SQL = STAGES_SQL + """
, last_signal AS (SELECT strategy_id, max(datum) AS datum, arg_max(action, datum) AS action FROM active GROUP BY strategy_id),
latest AS (SELECT ticker, max(datum) AS last_datum, arg_max(close, datum) AS last_close
           FROM clean WHERE close IS NOT NULL GROUP BY ticker)
SELECT strategy_id, s.ticker, days, multiplier, l.datum AS date_buy_signal, n.next_close AS price_buy, last_datum, last_close,
       CAST(last_close AS DOUBLE) - CAST(n.next_close AS DOUBLE) AS open_revenue
FROM last_signal l JOIN strategies s USING (strategy_id)
JOIN next_bar n ON n.ticker = s.ticker AND n.datum = l.datum
LEFT JOIN latest t ON t.ticker = s.ticker
WHERE l.action = 'buy'
"""
STRATEGY_ANNUAL_RETURN_SQL = STAGES_SQL + """
, hold AS (SELECT ticker, max(datum) - min(datum) AS seconds, ln(arg_max(close, datum)) - ln(arg_min(close, datum)) AS growth
           FROM clean WHERE close IS NOT NULL GROUP BY ticker),
used AS (SELECT strategy_id, count(*) AS trades, product(CAST(price_sell AS DOUBLE) / price_buy) AS growth
         FROM trades WHERE price_buy IS NOT NULL AND price_sell IS NOT NULL GROUP BY strategy_id)
SELECT strategy_id, s.ticker, days, multiplier, coalesce(u.trades, 0) AS trades, 10000 * coalesce(u.growth, 1.0) AS end_capital,
       CASE WHEN seconds <> 0 THEN exp(ln(coalesce(u.growth, 1.0)) / seconds * 365.25 * 86400) - 1 END AS annual_return,
       CASE WHEN seconds <> 0 THEN exp(h.growth / seconds * 365.25 * 86400) - 1 END AS hold_annual_return
FROM strategies s LEFT JOIN used u USING (strategy_id) LEFT JOIN hold h ON h.ticker = s.ticker
"""
WALK_FORWARD_BACKTEST_SQL = _stages(include_inactive=True) + """
, done AS (SELECT s.ticker, s.days, s.multiplier, year(make_timestamp(date_buy_signal * 1000000)) AS bought,
                  year(CAST(formatted_date_sell AS DATE)) AS sold, CAST(price_sell AS DOUBLE) - price_buy AS revenue
           FROM trades JOIN strategies s USING (strategy_id) WHERE price_buy IS NOT NULL AND price_sell IS NOT NULL),
years AS (SELECT DISTINCT ticker, year(make_timestamp(datum * 1000000)) AS year FROM clean),
past AS (SELECT y.ticker, y.year, days, multiplier, sum(revenue) AS past_revenue
         FROM years y JOIN done d ON d.ticker = y.ticker AND d.sold < y.year GROUP BY ALL),
best AS (SELECT * FROM past QUALIFY row_number() OVER (
             PARTITION BY ticker, year ORDER BY past_revenue DESC, days, multiplier) = 1)
SELECT b.ticker, CAST(b.year AS INT) AS year, b.days, b.multiplier, past_revenue,
       (SELECT count(*) FROM done d WHERE d.ticker = b.ticker AND d.bought = b.year
            AND d.days = b.days AND d.multiplier = b.multiplier) AS trades,
       coalesce((SELECT sum(revenue) FROM done d WHERE d.ticker = b.ticker AND d.bought = b.year
                     AND d.days = b.days AND d.multiplier = b.multiplier), 0) AS revenue,
       coalesce((SELECT sum(revenue) FROM done d WHERE d.ticker = b.ticker AND d.bought = b.year), 0)
           / (SELECT count(*) FROM strategies s WHERE s.ticker = b.ticker) AS mean_revenue
FROM best b
"""
