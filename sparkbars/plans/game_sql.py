"""DuckDB statements of the game jobs, used to check them."""

from __future__ import annotations

from sparkbars.plans.series_sql import CALENDAR_SQL

REGISTER_PLAYERS_SQL = """
WITH new AS (SELECT DISTINCT l.username FROM logins l ANTI JOIN players p USING (username))
SELECT CAST(player_id AS BIGINT) AS player_id, username FROM players
UNION ALL
SELECT CAST((SELECT coalesce(max(player_id), 0) FROM players) + row_number() OVER (ORDER BY username) AS BIGINT),
       username
FROM new
"""

GAME_SQL = CALENDAR_SQL + """
, bounds AS (SELECT max(day_index) AS end_time,
                    count(*) FILTER (WHERE datum < 1422887400) AS n_before FROM calendar)
, orders AS (
    SELECT order_id, any_value(run_id) AS run_id, any_value(ticker) AS ticker, any_value(game_time) AS game_time,
           any_value(num_shares) AS num_shares, count(*) AS copies
    FROM game_orders GROUP BY order_id
)
, daily AS (
    SELECT c.ticker, k.day_index, arg_max(c.close, c.datum) AS close
    FROM clean c JOIN calendar k USING (formatted_date) WHERE c.close IS NOT NULL GROUP BY c.ticker, k.day_index
)
, priced AS (
    SELECT o.*, (SELECT arg_max(d.close, d.day_index) FROM daily d
                 WHERE d.ticker = o.ticker AND d.day_index <= o.game_time) AS price
    FROM orders o
)
, checked AS (
    SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker'
                   WHEN num_shares = 0 THEN 'zero_shares'
                   WHEN game_time > (SELECT end_time FROM bounds) THEN 'after_end'
                   WHEN price IS NULL THEN 'no_price'
                   ELSE 'ok' END AS status
    FROM priced
)
, ok AS (SELECT * FROM checked WHERE status = 'ok')
, runs AS (
    SELECT run_id, username, coalesce(CAST(start_cash AS DOUBLE), 10000) AS start_cash, coalesce(step, 7) AS step
    FROM game_runs
)
, days AS (
    SELECT r.run_id, r.start_cash, unnest(range(0, (SELECT end_time FROM bounds) + 1, r.step)) AS game_time
    FROM runs r
)
, cash AS (
    SELECT d.run_id, d.game_time,
           any_value(d.start_cash) - coalesce(sum(CAST(o.num_shares AS DOUBLE) * CAST(o.price AS DOUBLE)), 0) AS cash
    FROM days d LEFT JOIN ok o ON o.run_id = d.run_id AND o.game_time <= d.game_time
    GROUP BY d.run_id, d.game_time
)
, pos AS (
    SELECT d.run_id, d.game_time, o.ticker, sum(o.num_shares) AS shares
    FROM days d JOIN ok o ON o.run_id = d.run_id AND o.game_time <= d.game_time
    GROUP BY d.run_id, d.game_time, o.ticker
)
, val AS (
    SELECT p.run_id, p.game_time,
           sum(CAST(p.shares AS DOUBLE) * CAST((SELECT arg_max(x.close, x.day_index) FROM daily x
                                                WHERE x.ticker = p.ticker AND x.day_index <= p.game_time) AS DOUBLE))
             AS holdings
    FROM pos p GROUP BY p.run_id, p.game_time
)
, portfolio AS (
    SELECT c.run_id, CAST(c.game_time AS INTEGER) AS game_time, c.cash, coalesce(v.holdings, 0) AS holdings,
           c.cash + coalesce(v.holdings, 0) AS net_worth
    FROM cash c LEFT JOIN val v USING (run_id, game_time)
)
"""

PORTFOLIO_VALUE_SQL = GAME_SQL + "SELECT * FROM portfolio"

GAME_LEADERBOARD_SQL = GAME_SQL + """
, final AS (SELECT run_id, arg_max(game_time, game_time) AS game_time, arg_max(net_worth, game_time) AS net_worth
            FROM portfolio GROUP BY run_id)
SELECT f.run_id, r.username, f.game_time, f.net_worth,
       CAST(row_number() OVER (ORDER BY f.net_worth DESC, f.run_id) AS INTEGER) AS rank
FROM final f JOIN game_runs r USING (run_id)
"""

ORDER_SETTLEMENT_CHECK_SQL = GAME_SQL + """
SELECT order_id, run_id, status, CAST(copies AS BIGINT) AS copies FROM checked
"""

GAME_TICKER_EXPOSURE_SQL = GAME_SQL + """
SELECT run_id, ticker, CAST(sum(num_shares) AS BIGINT) AS net_shares, CAST(count(*) AS BIGINT) AS orders,
       CAST(max(game_time) AS INTEGER) AS last_game_time
FROM ok GROUP BY run_id, ticker
"""

GAME_SETUP_SQL = GAME_SQL + """
, players_after AS (""" + REGISTER_PLAYERS_SQL + """)
SELECT r.run_id, p.player_id, r.start_cash, CAST(r.step AS INTEGER) AS step, 0 AS game_time,
       CAST((SELECT end_time FROM bounds) AS INTEGER) AS end_time,
       CAST((SELECT n_before FROM bounds) AS BIGINT) AS n_before,
       CAST((SELECT count(DISTINCT ticker) FROM game_orders g WHERE g.run_id = r.run_id) AS BIGINT) AS tickers
FROM runs r LEFT JOIN players_after p ON p.username = r.username
"""
