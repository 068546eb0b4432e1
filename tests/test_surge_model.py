"""Surge prediction: features and labels against plain windows, and held-out skill on made-up series."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyspark.sql import functions as F

from sparkbars.operators.chunks import over_chunks, window_extremes
from sparkbars.operators import surge_model
from sparkbars.plans.strategy_jobs import load_clean_bars
from tests.bars import bars


def _made_up_bars(spark):
    """Made-up prices: half the tickers climb steadily enough to multiply fivefold within 250 bars,
    the others wander; plus a benchmark, NULL closes and exact repeats that must not matter."""
    rng = np.random.default_rng(7)
    rows = []
    day = 86400
    start = 1_300_000_000
    for k in range(24):
        ticker = f"T{k:02d}"
        climbs = k % 2 == 0
        price = 10.0
        for i in range(700):
            step = (math.log(5.0) / 200.0 if climbs else 0.0) + rng.normal(0.0, 0.01)
            price *= math.exp(step)
            close = None if i % 97 == 13 else float(price)
            rows.append((ticker, start + i * day, close, int(1000 + rng.integers(0, 500))))
    rows += [("^BMI", start + i * day, 100.0 + i, 1) for i in range(700)]
    rows += rows[:50]
    clean = spark.createDataFrame(rows, "ticker string, datum long, close float, volume long") \
        .dropDuplicates(["ticker", "datum"])
    universe = spark.createDataFrame(
        [(f"T{k:02d}", "Tech" if k % 3 else "Energy") for k in range(24)], "symbol string, sector string")
    return clean, universe


def test_climbing_shares_are_told_apart_on_later_bars(spark):
    clean, universe = _made_up_bars(spark)
    features = surge_model.surge_features(clean, universe, chunk_bars=300).cache()
    assert features.where(F.col("ticker") == "^BMI").count() == 0
    report = {r["split"]: r for r in surge_model.surge_predictor_report(features).collect()}
    test = report["test"]
    assert test["rows"] > 0 and 0 < test["positives"] < test["rows"]
    assert test["auc_roc"] > 0.95
    assert test["accuracy"] > 0.9
    train, held_out = surge_model.split_by_time(features, report["train"]["cut_datum"])
    assert train.agg(F.max("horizon_end")).first()[0] < held_out.agg(F.min("datum")).first()[0]
    features.unpersist()


def test_bars_of_one_class_are_counted_without_scores(spark):
    rows = [("AAA", at, 0, at + 5) for at in range(100)]
    report = surge_model.surge_predictor_report(spark.createDataFrame(rows, "ticker string, datum long, label int, horizon_end long")).collect()
    assert [(row["split"], row["positives"], row["auc_roc"], row["accuracy"]) for row in report] == [("train", 0, None, None), ("test", 0, None, None)]
    assert sum(row["rows"] for row in report) > 80
    empty = surge_model.surge_predictor_report(spark.createDataFrame([], "ticker string, datum long, label int, horizon_end long")).collect()
    assert [row["rows"] for row in empty] == [0, 0]


def test_extremes_are_built_in_the_same_passes(spark):
    closes = [float(at * 37 % 101 + 1) for at in range(60)]
    laid = over_chunks(bars(spark, closes), lookback=10, lookahead=10)
    wanted = {"high": ("close", 10, F.greatest, F.lag), "low": ("close", 10, F.least, F.lag), "ahead": ("close", 10, F.greatest, F.lead)}
    found = [tuple(row) for row in window_extremes(laid, wanted).orderBy("datum").select(*wanted).collect()]
    assert found == [(max(closes[max(at - 9, 0):at + 1]), min(closes[max(at - 9, 0):at + 1]), max(closes[at + 1:at + 11], default=None))
                     for at in range(60)]
