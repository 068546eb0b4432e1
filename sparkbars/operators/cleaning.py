"""Reducing stored bars to one trusted bar per ticker and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.values import trusted_price
from sparkbars.sources.tables import PRICE_FIELDS, STORED_BAR_COLUMNS


def clean_price_bars(stored: DataFrame) -> DataFrame:
    """One bar per (ticker, datum): the latest loaded version, with untrustworthy prices as NULL.

    Of the rows sharing a key the one with the greatest ``ingested_at`` wins; exact copies count
    once, and among different rows loaded at the same instant the choice is made by comparing the
    remaining values, so reruns pick the same row whatever the input order. Then NaN, infinite,
    zero or negative prices become NULL. Ticker text and all other values pass unchanged.

    The reduction is a hash aggregate on (ticker, datum): partial aggregation runs before the
    shuffle, and a ticker with very many bars still spreads over many keys.
    """
    rest = [c for c in STORED_BAR_COLUMNS if c not in ("ticker", "datum", "ingested_at")]
    latest = stored.groupBy("ticker", "datum").agg(
        F.max(F.struct("ingested_at", *rest)).alias("_v")
    )
    cols = []
    for c in STORED_BAR_COLUMNS:
        if c in ("ticker", "datum"):
            cols.append(F.col(c))
        elif c in PRICE_FIELDS:
            cols.append(trusted_price(F.col(f"_v.{c}")).alias(c))
        else:
            cols.append(F.col(f"_v.{c}").alias(c))
    return latest.select(*cols)


# DuckDB form of the same rule, used to check the Spark job. Rows loaded at the same instant are
# ordered by their values the way Spark compares structs (NULL lowest, NaN highest).
CLEAN_PRICE_BARS_SQL = """
SELECT ticker, datum,
       CASE WHEN isfinite(high) AND high > 0 THEN high END AS high,
       CASE WHEN isfinite(low) AND low > 0 THEN low END AS low,
       CASE WHEN isfinite(open) AND open > 0 THEN open END AS open,
       CASE WHEN isfinite(close) AND close > 0 THEN close END AS close,
       volume,
       CASE WHEN isfinite(adjclose) AND adjclose > 0 THEN adjclose END AS adjclose,
       formatted_date, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, datum
        ORDER BY ingested_at DESC, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST, adjclose DESC NULLS LAST,
                 formatted_date DESC NULLS LAST) AS rn
    FROM price_bars
) WHERE rn = 1
"""
