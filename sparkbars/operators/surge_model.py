"""Predicting surges: per-bar features, a forward-looking label, a fitted model and its held-out score.

A bar is labelled a surge start when some close of the next ``horizon`` bars is at least ``factor``
times its own close (the rule of the surge list). Features look only backwards from the bar:

* ``ret_5``, ``ret_20``, ``ret_60``: log returns over 5, 20 and 60 bars
* ``vol_20``: sample standard deviation of one-bar log returns over the last 20 bars
* ``volume_surprise``: log(1 + volume) minus its mean over the last 20 bars
* ``off_high``, ``off_low``: log of close over the highest and the lowest close of the last
  ``range_bars`` bars
* ``log_close``: the price level (cheap shares multiply more easily)
* ``sector`` from the company list

All windows run per (ticker, chunk) on the chunk layout of :mod:`sparkbars.operators.chunks`, so a
ticker with a very long history spreads over many tasks. Highest and lowest closes over a window of
``n`` bars are built by doubling (``log2 n`` lag or lead steps of O(1) per row) rather than a sliding
frame, which Spark re-aggregates in full for every row.

The model is a class-weighted logistic regression from Spark ML, fitted on bars whose whole label
horizon ends before a cut-off time and scored on bars at or after it, so no price that decides a
training label is seen again at test time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.chunks import (
    DEFAULT_CHUNK_BARS,
    chunk_order,
    over_chunks,
    window_extremes,
)
from sparkbars.operators.surges import BENCHMARK

NUMERIC_FEATURES = ["ret_5", "ret_20", "ret_60", "vol_20", "volume_surprise", "off_high", "off_low", "log_close"]
# Bars of history a bar needs before it gets features (the longest return).
MIN_HISTORY = 60
UNKNOWN_SECTOR = "unknown"


def surge_features(clean: DataFrame, universe: DataFrame, factor: float = 5.0, horizon: int = 250,
                   range_bars: int = 250, chunk_bars: int = DEFAULT_CHUNK_BARS,
                   benchmark: str = BENCHMARK) -> DataFrame:
    """One row per clean bar with a close and at least ``MIN_HISTORY`` earlier bars (benchmark
    excluded): ticker, datum, the features, ``label`` (1 when a close of the next ``horizon`` bars
    reaches ``factor`` x this close, else 0) and ``horizon_end``, the datum of the ``horizon``-th
    next bar (NULL while the label's whole horizon is not yet observed).
    """
    bars = clean.where(F.col("close").isNotNull() & (F.col("ticker") != F.lit(benchmark))) \
        .select("ticker", "datum", "close", "volume")
    lookback = max(range_bars, MIN_HISTORY + 1, 20)
    laid = over_chunks(bars, lookback=lookback, lookahead=horizon, chunk_bars=chunk_bars)
    w = chunk_order()
    lc = F.log(F.col("close").cast("double"))
    df = laid.withColumn("log_close", lc).withColumn("_lv", F.log1p(F.greatest(F.col("volume"), F.lit(0)).cast("double")))
    df = df.withColumn("_r1", F.col("log_close") - F.lag("log_close", 1).over(w))
    last20 = w.rowsBetween(-19, 0)
    df = df.select(
        "*",
        *[(F.col("log_close") - F.lag("log_close", k).over(w)).alias(f"ret_{k}") for k in (5, 20, 60)],
        F.stddev_samp("_r1").over(last20).alias("vol_20"),
        (F.col("_lv") - F.avg("_lv").over(last20)).alias("volume_surprise"),
        F.lead("datum", horizon).over(w).alias("horizon_end"),
    )
    df = window_extremes(df, {"_hi": ("log_close", range_bars, F.greatest, F.lag), "_lo": ("log_close", range_bars, F.least, F.lag),
                              "_ahead": ("close", horizon, F.greatest, F.lead)})
    labelled = df.where(F.col("_core") & (F.col("bar_no") > F.lit(MIN_HISTORY))).select(
        "ticker", "datum",
        "ret_5", "ret_20", "ret_60", F.coalesce("vol_20", F.lit(0.0)).alias("vol_20"),
        F.coalesce("volume_surprise", F.lit(0.0)).alias("volume_surprise"),
        (F.col("log_close") - F.col("_hi")).alias("off_high"),
        (F.col("log_close") - F.col("_lo")).alias("off_low"),
        "log_close",
        F.when(F.col("_ahead").cast("double") >= F.lit(float(factor)) * F.col("close").cast("double"), 1)
        .otherwise(0).alias("label"),
        "horizon_end",
    )
    sectors = universe.select(F.col("symbol").alias("ticker"), "sector")
    return labelled.join(sectors, "ticker", "left").withColumn(
        "sector", F.coalesce(F.nullif(F.trim(F.col("sector")), F.lit("")), F.lit(UNKNOWN_SECTOR)))


def time_cut(features: DataFrame, share: float = 0.7) -> int | None:
    """A datum with about ``share`` of the bars whose label horizon is observed before it; None if there are no such bars."""
    row = features.where(F.col("horizon_end").isNotNull()) \
        .agg(F.percentile_approx("datum", share, 10_000).alias("cut")).first()
    return None if row["cut"] is None else int(row["cut"])


def split_by_time(features: DataFrame, cut: int) -> tuple[DataFrame, DataFrame]:
    """(train, test): train bars' horizons end before ``cut``; test bars start at or after it."""
    observed = features.where(F.col("horizon_end").isNotNull())
    return (observed.where(F.col("horizon_end") < F.lit(cut)),
            observed.where(F.col("datum") >= F.lit(cut)))


def _with_class_weight(train: DataFrame) -> DataFrame:
    """Positive bars weighted by negatives/positives so the rare class counts as much as the other."""
    counts = train.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = int(counts["pos"] or 0), int(counts["n"])
    if pos == 0 or pos == n:
        raise ValueError("the training bars hold a single class")
    ratio = (n - pos) / pos
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))


def fit_surge_model(train: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    """A fitted pipeline: sector one-hot, assembled features, class-weighted logistic regression."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="sector", outputCol="_sector_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_sector_ix"], outputCols=["_sector_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["_sector_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg_param, maxIter=max_iter),
    ])
    return pipeline.fit(_with_class_weight(train))


def score(model, bars: DataFrame) -> DataFrame:
    """Bars with ``probability`` (of a surge) and ``prediction`` (1 when above one half)."""
    out = model.transform(bars)
    return out.withColumn("p_surge", vector_to_array("probability")[1])


def evaluate(scored: DataFrame, split: str) -> dict:
    """Held-out measures of one scored set: size, base rate, ROC and PR areas, and the confusion
    counts at the fitted threshold turned into accuracy, precision and recall."""
    c = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").alias("positives"),
        F.sum(F.when((F.col("prediction") == 1) & (F.col("label") == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("prediction") == 1) & (F.col("label") == 0), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("prediction") == 0) & (F.col("label") == 0), 1).otherwise(0)).alias("tn"),
    ).first()
    rows, pos = int(c["rows"]), int(c["positives"] or 0)
    tp, fp, tn = int(c["tp"] or 0), int(c["fp"] or 0), int(c["tn"] or 0)
    two_classes = 0 < pos < rows
    roc = pr = None
    if two_classes:
        ev = BinaryClassificationEvaluator(rawPredictionCol="p_surge", labelCol="label")
        roc = ev.evaluate(scored, {ev.metricName: "areaUnderROC"})
        pr = ev.evaluate(scored, {ev.metricName: "areaUnderPR"})
    return {
        "split": split,
        "rows": rows,
        "positives": pos,
        "base_rate": pos / rows if rows else None,
        "auc_roc": roc,
        "auc_pr": pr,
        "accuracy": (tp + tn) / rows if rows else None,
        "majority_accuracy": max(pos, rows - pos) / rows if rows else None,
        "precision": tp / (tp + fp) if tp + fp else None,
        "recall": tp / pos if pos else None,
    }


def count_only(bars: DataFrame, split: str) -> dict:
    """The measures of a set that no model has scored: its size and base rate."""
    counts = bars.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("positives")).first()
    rows, positives = counts["rows"], counts["positives"]
    return dict.fromkeys(["auc_roc", "auc_pr", "accuracy", "precision", "recall"]) | {
        "split": split, "rows": rows, "positives": positives, "base_rate": positives / rows if rows else None,
        "majority_accuracy": max(positives, rows - positives) / rows if rows else None}


REPORT_SCHEMA = (
    "split string, cut_datum bigint, rows bigint, positives bigint, base_rate double, auc_roc double, "
    "auc_pr double, accuracy double, majority_accuracy double, precision double, recall double"
)


def surge_predictor_report(features: DataFrame, share: float = 0.7) -> DataFrame:
    """Fit on the earlier bars, score both sets; one row each for 'train' and 'test'.

    If the earlier bars are all alike, nothing can be learnt: the rows then count the bars and have no scores.
    """
    cut = time_cut(features, share)
    train, test = split_by_time(features, cut if cut is not None else 0)
    learnable = train.agg(F.count_distinct("label")).first()[0] == 2
    model = fit_surge_model(train) if learnable else None
    rows = []
    for name, part in (("train", train), ("test", test)):
        if model is None:
            rows.append(count_only(part, name))
            continue
        scored = score(model, part).select("label", "prediction", "p_surge").persist()  # read once for each measure
        rows.append(evaluate(scored, name))
        scored.unpersist()
    spark = features.sparkSession
    return spark.createDataFrame(
        [(r["split"], cut, r["rows"], r["positives"], r["base_rate"], r["auc_roc"], r["auc_pr"],
          r["accuracy"], r["majority_accuracy"], r["precision"], r["recall"]) for r in rows],
        REPORT_SCHEMA,
    )

