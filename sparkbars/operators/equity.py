"""What a trading rule is worth over time when it trades every ticker at once.

Every ticker starts with money 1. A buy turns all of its money into shares, a sale all of its shares into money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.chunks import day_of, previous_rows, running_total
from sparkbars.operators.grid import Parameter

RULE = ["days", "multiplier"]
SERIES = ["ticker", *RULE]


def date_of(datum: str) -> Column:
    """UTC date of a time in epoch seconds."""
    return F.date_from_unix_date(day_of(F.col(datum)).cast("int"))


def holdings(orders: DataFrame) -> DataFrame:
    """``money`` and ``shares`` of each ticker and rule at the end of every date on which they changed.

    ``orders`` have ``next_datum`` and ``next_close``, when and at which price they are carried out. An order
    without such a price does nothing, nor does a buy without money or a sale without shares.
    """
    carried_out = orders.where("next_datum IS NOT NULL AND next_close IS NOT NULL")
    changes = previous_rows(carried_out, SERIES, ["action"]).where("action <> coalesce(previous.action, 'sell')")
    changes = previous_rows(changes.drop("previous"), SERIES, ["next_close"])
    price = F.col("next_close").cast("double")
    gain = F.when(F.col("action") == "sell", F.ln(price) - F.ln(F.col("previous.next_close").cast("double"))).otherwise(0.0)
    worth = F.exp("log_worth")
    state = F.struct(F.when(F.col("action") == "sell", worth).otherwise(0.0).alias("money"),
                     F.when(F.col("action") == "buy", worth / price).otherwise(0.0).alias("shares"))
    return running_total(changes.withColumn("gain", gain), SERIES, "gain", "log_worth").groupBy(
        *SERIES, date_of("next_datum").alias("date")).agg(F.max_by(state, "next_datum").alias("held"))


def equity_curve(clean: DataFrame, orders: DataFrame, parameters: list[Parameter]) -> DataFrame:
    """Mean worth of all tickers under each rule on every date that has a bar, and how it compares with its peak so far.

    A ticker without a bar on a date keeps its worth, so only its changes are added up: dates are the longest
    series that one task orders. Shares are valued at the ticker's latest known close. All rules are columns of one
    row per ticker and date, so the bars are ordered once whatever the number of rules.
    """
    known = F.when(F.col("close").isNotNull(), F.col("datum"))
    closes = clean.groupBy("ticker", date_of("datum").alias("date")).agg(F.max_by("close", known).alias("close"))
    rules = [(F.lit(p.days).cast("int"), F.lit(p.multiplier).cast("float")) for p in parameters]
    held = holdings(orders).groupBy("ticker", "date").agg(*[
        F.max(F.when((F.col("days") == days) & (F.col("multiplier") == multiplier), F.col(f"held.{name}"))).alias(f"{name}_{at}")
        for at, (days, multiplier) in enumerate(rules) for name in ("money", "shares")])

    by_date = Window.partitionBy("ticker").orderBy("date")
    daily = closes.join(held, ["ticker", "date"], "left")
    latest = daily.select("ticker", "date", *[F.last(name, True).over(by_date).alias(name) for name in daily.columns[2:]])
    valued = {}
    for at in range(len(rules)):
        shares = F.coalesce(f"shares_{at}", F.lit(0.0))
        valued |= {f"holds_{at}": (shares > 0).cast("long"),
                   f"worth_{at}": F.coalesce(f"money_{at}", F.lit(1.0)) + F.coalesce(shares * F.col("close"), F.lit(0.0))}
    change = lambda name: (F.col(name) - F.lag(name, 1, 0 if name.startswith("holds") else 1.0).over(by_date)).alias(name)
    by_rule = latest.withColumns(valued).select("date", *map(change, valued)).groupBy("date").agg(*[F.sum(name).alias(name) for name in valued])
    changes = by_rule.select("date", F.inline(F.array(*[
        F.struct(days.alias("days"), multiplier.alias("multiplier"), F.col(f"worth_{at}").alias("worth"), F.col(f"holds_{at}").alias("holds"))
        for at, (days, multiplier) in enumerate(rules)])))

    so_far = Window.partitionBy(*RULE).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tickers = clean.agg(F.count_distinct("ticker")).first()[0]
    curve = changes.select(*RULE, "date", (1 + F.sum("worth").over(so_far) / F.lit(max(tickers, 1))).alias("equity"), F.sum("holds").over(so_far).alias("holding"))
    return curve.withColumn("of_peak", F.col("equity") / F.max("equity").over(so_far))
