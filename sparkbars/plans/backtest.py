"""The moving-average backtest as one Spark plan with stored stages.

    clean bars -> strategies -> averages -> positions -> signals -> pairs -> trades -> report

Bars are shuffled to clean, to number and to cut them into chunks. Averages, the next bar's close used for fills, and every
strategy's position and signal are columns of the bar rows, computed in the bars' own order, so
they need no further shuffle or sort. Strategy rows come from exploding those columns inside each
task (no join fans bars out against a strategy table); only the bars that signal are exploded for
pairing, so the pairing window shuffles and sorts just those few rows. The trades, a small
fraction of the rows, are shuffled again for the per-strategy report.

Each stage (strategies, averages, actions, trades, report) replaces its stored contents in full,
so a rerun over the same input leaves the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.grid import Parameter, number_tickers, strategy_grid, strategy_id, window_lengths
from sparkbars.operators.chunks import DEFAULT_CHUNK_BARS, chunk_order, lay_out_chunks, number_bars
from sparkbars.operators.indicators import long_averages, ma_column, with_moving_averages
from sparkbars.operators.reports import strategy_report
from sparkbars.operators.signals import above_column, action_of, crossing_column
from sparkbars.operators.trades import TRADE_COLUMNS
from sparkbars.sources.tables import replace_stage

REPORT_KEYS = ["strategy_id", "ticker", "days", "multiplier"]


class Backtest:
    """Stages of one backtest over clean bars and a parameter grid.

    Stages are computed on first use and stored under ``stage_dir`` when it is given (each write
    replaces the stage in full and later stages read the stored copy back).
    """

    def __init__(self, clean: DataFrame, parameters: list[Parameter], stage_dir: str | None = None,
                 chunk_bars: int = DEFAULT_CHUNK_BARS):
        if not parameters:
            raise ValueError("the parameter grid is empty")
        self.parameters = parameters
        self.lengths = window_lengths(parameters)
        self.stage_dir = stage_dir
        self.chunk_bars = max(int(chunk_bars), max(self.lengths) + 2)
        self._cache: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] = []
        # Read twice (ticker numbering, averages): keep it rather than clean the bars again.
        self.clean = self._persist(clean.select("ticker", "datum", "close", "formatted_date"))

    def _store(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """``df`` stored as a stage. Rows made from the bars in their order are clustered by ticker and need no sort."""
        if self.stage_dir is None:
            return df
        return replace_stage(df, f"{self.stage_dir}/{name}", sort_by)

    def _persist(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def tickers(self) -> DataFrame:
        if "tickers" not in self._cache:
            self._cache["tickers"] = number_tickers(self.clean).checkpoint(eager=True)
        return self._cache["tickers"]

    def strategies(self) -> DataFrame:
        if "strategies" not in self._cache:
            grid = strategy_grid(self.tickers(), self.parameters)
            self._cache["strategies"] = self._store("strategies", grid, ["strategy_id"])
        return self._cache["strategies"]

    def features(self) -> DataFrame:
        """Clean bars with every average, the next bar's close and date, and every strategy's
        action as a column ``buys_<i>`` (one per parameter pair): true for a buy, false for a sell.

        Positions and signals are computed per bar across all parameter pairs at once, in the
        bars' own order (by ticker, then datum), so no per-strategy sort is needed.
        """
        if "features" not in self._cache:
            # Long series are cut into chunks with a halo of the longest lookback (the average's
            # d + 1 bars plus the previous bar's position) and one bar of lookahead (the fill).
            laid_out = lay_out_chunks(number_bars(self.clean), lookback=max(self.lengths) + 2,
                                      lookahead=1, chunk_bars=self.chunk_bars)
            order = chunk_order()
            wide = with_moving_averages(laid_out, self.lengths, order=order).withColumns({
                "next_close": F.lead("close").over(order),
                "next_datum": F.lead("datum").over(order),
                "next_date": F.lead("formatted_date").over(order),
            })
            above = {
                f"_above_{i}": above_column(F.col(ma_column(p.days)), F.col("close"), F.lit(p.multiplier).cast("float"))
                for i, p in enumerate(self.parameters)
            }
            wide = wide.withColumns(above)
            previous = {f"_prev_{i}": F.lag(f"_above_{i}").over(order) for i in range(len(self.parameters))}
            wide = wide.withColumns(previous)
            actions = {
                f"buys_{i}": crossing_column(F.col(f"_above_{i}"), F.col(f"_prev_{i}"))
                for i in range(len(self.parameters))
            }
            wide = wide.withColumns(actions).drop(*above.keys(), *previous.keys()) \
                .where(F.col("_core")).drop("_core", "_span")
            numbered = self.tickers()
            self._cache["features"] = self._persist(wide.join(numbered, "ticker"))
        return self._cache["features"]

    def averages(self) -> DataFrame:
        if "averages" not in self._cache:
            long = long_averages(self.features(), self.lengths)
            self._cache["averages"] = self._store("mov_avg", long)
        return self._cache["averages"]

    def _strategy_rows(self, only_active: bool) -> DataFrame:
        """Explode the per-bar action columns into one row per strategy and bar."""
        n = len(self.parameters)
        entries = F.array(*[
            F.struct(
                F.lit(i + 1).cast("int").alias("param_no"),
                F.lit(p.days).cast("int").alias("days"),
                F.lit(p.multiplier).cast("float").alias("multiplier"),
                F.col(f"buys_{i}").alias("buys"),
            )
            for i, p in enumerate(self.parameters)
        ])
        bars = self.features()
        if only_active:  # most bars give no signal: these are left out before they are exploded
            bars = bars.where(F.coalesce(*[F.col(f"buys_{i}") for i in range(n)]).isNotNull())
        rows = bars.select(
            "ticker", "ticker_no", "_chunk", "datum", "close", "next_close", "next_datum", "next_date", F.inline(entries))
        if only_active:
            rows = rows.where(F.col("buys").isNotNull())
        return rows.withColumns({"action": action_of(F.col("buys")), "strategy_id": strategy_id(F.col("ticker_no"), F.col("param_no"), n)})

    def active_rows(self) -> DataFrame:
        """The rows of strategies and bars with a signal; few, but read several times for pairing, so they are kept."""
        if "active" not in self._cache:
            self._cache["active"] = self._persist(self._strategy_rows(only_active=True))
        return self._cache["active"]

    def positions(self) -> DataFrame:
        """One row per strategy and bar: close, average and ``above``, from the columns of the bar's own row."""
        self.strategies()  # store the strategy table alongside
        averages = {p.days: F.col(ma_column(p.days)).alias("ma") for p in self.parameters}
        entries = F.array(*[
            F.struct(F.lit(i + 1).cast("int").alias("param_no"), F.lit(p.days).cast("int").alias("days"),
                     F.lit(p.multiplier).cast("float").alias("multiplier"), averages[p.days])
            for i, p in enumerate(self.parameters)
        ])
        rows = self.features().select("ticker", "ticker_no", "datum", "close", "formatted_date", F.inline(entries))
        return rows.select(
            strategy_id(F.col("ticker_no"), F.col("param_no"), len(self.parameters)).alias("strategy_id"),
            "ticker", "days", "multiplier", "datum", "close", "formatted_date", "ma",
            above_column(F.col("ma"), F.col("close"), F.col("multiplier")).alias("above"),
        )

    def signals(self) -> DataFrame:
        if "signals" not in self._cache:
            self.strategies()
            actions = self._strategy_rows(only_active=False).select("strategy_id", "datum", "action")
            self._cache["signals"] = self._store("actions", actions)
        return self._cache["signals"]

    def last_signals(self) -> DataFrame:
        """The last buy or sell signal of every strategy that has one, with the next bar's close."""
        last = F.max_by(F.struct("datum", "action", "next_close"), "datum").alias("_last")
        return self.active_rows().groupBy("strategy_id", "ticker", "days", "multiplier").agg(last).select(
            "strategy_id", "ticker", "days", "multiplier", "_last.*")

    def orders(self) -> DataFrame:
        """Every buy and sell signal with the time and close of the next bar, at which it is carried out."""
        return self.active_rows().select(
            "ticker", "_chunk", "days", "multiplier", "datum", "action", "next_datum", "next_close")

    def trades(self) -> DataFrame:
        if "trades" not in self._cache:
            self.signals()
            active = self.active_rows()
            carried = ["datum", "action", "next_close", "next_date"]
            in_chunk = Window.partitionBy("ticker", "_chunk", "strategy_id").orderBy("datum")
            prev = {c: F.lag(c).over(in_chunk) for c in carried}
            with_prev = active.select(
                "ticker", "_chunk", "strategy_id", "datum", "action", "next_close", "next_date",
                F.row_number().over(in_chunk).alias("_k"),
                *[v.alias(f"prev_{k}") for k, v in prev.items()],
            )
            # The first signal of a chunk pairs with the last signal of the nearest earlier chunk
            # that has one: a one-row-per-(strategy, chunk) table, ordered over chunks only.
            last = active.groupBy("ticker", "strategy_id", "_chunk").agg(
                F.max_by(F.struct(*carried), "datum").alias("_last"))
            earlier = Window.partitionBy("ticker", "strategy_id").orderBy("_chunk")
            handover = last.select("ticker", "strategy_id", "_chunk",
                                   F.lag("_last").over(earlier).alias("_before"), F.lit(1).alias("_k"))
            joined = with_prev.join(handover, ["ticker", "strategy_id", "_chunk", "_k"], "left")
            paired = joined.select(
                "strategy_id", "datum", "action", "next_close", "next_date",
                *[F.coalesce(F.col(f"prev_{c}"), F.col(f"_before.{c}")).alias(f"prev_{c}") for c in carried],
            ).where((F.col("action") == "sell") & (F.col("prev_action") == "buy"))
            trades = paired.select(
                "strategy_id",
                F.col("prev_datum").alias("date_buy_signal"),
                F.col("prev_next_close").alias("price_buy"),
                F.col("prev_next_date").alias("formatted_date_buy"),
                F.col("datum").alias("date_sell_signal"),
                F.col("next_close").alias("price_sell"),
                F.col("next_date").alias("formatted_date_sell"),
            ).select(*TRADE_COLUMNS)
            self._cache["trades"] = self._store("trades", trades, ["strategy_id", "date_buy_signal"])
        return self._cache["trades"]

    def report(self) -> DataFrame:
        if "report" not in self._cache:
            self.averages()  # every backtest stores its averages with the other stages
            rep = strategy_report(self.trades())
            self._cache["report"] = self._store("report", rep, ["strategy_id"])
        return self._cache["report"]

    def keyed_report(self) -> DataFrame:
        """The report with each strategy's ticker, days and multiplier."""
        rep = self.report()
        strategies = self.strategies()
        return rep.join(strategies, "strategy_id").select(
            *REPORT_KEYS, *[c for c in rep.columns if c != "strategy_id"]
        )
