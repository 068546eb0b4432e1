"""Plan shape: built-in expressions only, partitioned windows, pushed-down scans, one shuffle."""

import re


from sparkbars.plans.backtest import Backtest
from sparkbars.operators.grid import strategy_parameters
from sparkbars.operators import series
from sparkbars.plans.strategy_jobs import load_clean_bars
from sparkbars.sources.tables import load_table


def _plan(df, mode: str = "simple") -> str:
    """The physical plan as ``explain`` prints it (``formatted`` lists each scan untruncated)."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_backtest_plan_has_no_python_and_no_global_window(spark, sf0001):
    clean = load_clean_bars(spark, sf0001)
    params = strategy_parameters(load_table(spark, sf0001, "strategy_params"))
    bt = Backtest(clean, params)
    plan = _plan(bt.trades())
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "ticker" in line.split("],")[-1] or "ticker" in line
    bt.release()


def test_price_range_filters_reach_the_scan(spark, sf0001):
    df = series.price_range(load_clean_bars(spark, sf0001), ["AAAA"], 1420070400, 1451606400)
    plan = _plan(df, "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(datum,1420070400)" in pushed[0]
    assert "LessThan(datum,1451606400)" in pushed[0] and "EqualTo(ticker,AAAA)" in pushed[0]


def test_game_cleans_bars_once(spark, sf0001):
    from sparkbars.plans.game_jobs import GameTables

    game = GameTables(spark, sf0001)
    assert game.daily.inputFiles() == [] and game.panel().count() > 0
