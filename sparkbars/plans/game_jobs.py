"""Game jobs over a folder of tables: players, setup, aliases, portfolios and order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import calendars, game
from sparkbars.plans.strategy_jobs import load_clean_bars
from sparkbars.session import job_folder
from sparkbars.sources.stores import quarantine
from sparkbars.sources.tables import load_table, replace_stage


class GameTables:
    """Calendar, bounds, price panel and settled orders shared by the game jobs of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, anchor: int = calendars.DEFAULT_ANCHOR):
        self.spark = spark
        self.tables_dir = tables_dir
        # All that the game needs of the bars, kept so that they are cleaned once.
        self.daily = game.daily_closes(load_clean_bars(spark, tables_dir)).checkpoint(eager=True)
        self.calendar = calendars.trading_calendar(self.daily, anchor).checkpoint(eager=True)
        bounds = calendars.calendar_bounds(self.calendar, anchor).first()  # one aggregate row
        self.n_before = int(bounds["n_before"])
        self.end_time = int(bounds["end_time"]) if bounds["end_time"] is not None else -1
        self._panel: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, name)

    def panel(self) -> DataFrame:
        if self._panel is None:
            self._panel = game.daily_price_panel(
                self.daily.withColumn("datum", F.col("closed")), self.calendar, self.end_time).checkpoint(eager=True)
        return self._panel

    def settled(self) -> DataFrame:
        return game.settle_orders(self.table("game_orders"), self.panel(), self.end_time)


def register_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player table after registering every login name (stored as the player table)."""
    players = game.register_players(load_table(spark, tables_dir, "players"), load_table(spark, tables_dir, "logins"))
    return replace_stage(players, f"{job_folder(spark, tables_dir, 'register_players')}/players", ["player_id"])


def game_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening state of every started game; stores the state, zero-share portfolios and calendar."""
    folder = job_folder(spark, tables_dir, "game_setup")
    g = GameTables(spark, tables_dir)
    replace_stage(g.calendar, f"{folder}/calendar", ["datum"])
    players = game.register_players(g.table("players"), g.table("logins"))
    runs = game.run_settings(g.table("game_runs"))
    orders = g.table("game_orders").where(F.col("ticker").isNotNull())
    traded = orders.select("run_id", "ticker").distinct()
    replace_stage(traded.withColumn("num_shares", F.lit(0).cast("long")), f"{folder}/portfolio", ["run_id"])
    counts = traded.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("tickers"))
    state = (
        runs.join(players, "username", "left")
        .join(counts, "run_id", "left")
        .select(
            "run_id", "player_id", "start_cash", "step",
            F.lit(0).cast("int").alias("game_time"),
            F.lit(g.end_time).cast("int").alias("end_time"),
            F.lit(g.n_before).cast("long").alias("n_before"),
            F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"),
        )
    )
    return replace_stage(state, f"{folder}/state", ["run_id"])


def mask_tickers(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Four-letter aliases of each run's traded tickers (stored as the alias table)."""
    aliases = game.mask_tickers(load_table(spark, tables_dir, "game_orders"), seed)
    return replace_stage(aliases, f"{job_folder(spark, tables_dir, 'mask_tickers')}/aliases", ["run_id"])


def portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = GameTables(spark, tables_dir)
    return game.portfolio_value(g.table("game_runs"), g.settled(), g.panel(), g.end_time)


def game_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = GameTables(spark, tables_dir)
    values = game.portfolio_value(g.table("game_runs"), g.settled(), g.panel(), g.end_time)
    return game.game_leaderboard(values, g.table("game_runs"))


def order_settlement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every order; orders that do not settle are quarantined."""
    g = GameTables(spark, tables_dir)
    checked = g.settled().select("order_id", "run_id", "status", F.col("copies").cast("long"))
    checked = replace_stage(checked, f"{job_folder(spark, tables_dir, 'order_settlement_check')}/checked",
                            ["order_id"])
    quarantine(checked.where(F.col("status") != "ok"),
               f"{job_folder(spark, tables_dir, 'order_settlement_check')}/quarantine")
    return checked


def game_ticker_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = GameTables(spark, tables_dir)
    return game.ticker_exposure(g.settled())
