"""Stored stages: complete, kept between sessions, and never removed; null checks of responses."""

import glob
import json
import os

from sparkbars.operators.chunks import over_chunks
from sparkbars.plans import backtest, strategy_jobs
from sparkbars.session import job_folder


def test_every_backtest_stores_all_its_stages(spark, sf0001):
    strategy_jobs.backtest_moving_average_strategies(spark, sf0001).count()
    folder = job_folder(spark, sf0001, "backtest").removeprefix("file:")
    assert {"strategies", "mov_avg", "actions", "trades", "report"} <= set(os.listdir(folder))
    assert glob.glob(f"{folder}/mov_avg/*/part-*")


def test_stage_folder_keeps_the_address_of_the_input(spark):
    assert job_folder(spark, "hdfs://node/data", "job") == job_folder(spark, "hdfs://node/data/", "job")
    assert job_folder(spark, "hdfs://node/data", "job") != job_folder(spark, "hdfs://other/data", "job")


def test_a_window_may_be_longer_than_a_chunk(spark):
    bars = spark.createDataFrame([("ABCD", at * 86_400, float(at)) for at in range(50)], "ticker string, datum long, close double")
    laid = over_chunks(bars, lookback=20, lookahead=3, chunk_bars=7)
    assert laid.where("_core").count() == 50
    assert laid.where("_chunk = 1 and not _core and datum < 20 * 86400").count() == 20
